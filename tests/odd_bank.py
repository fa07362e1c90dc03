"""A small bank dataset of edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary values are common.
"""

from __future__ import annotations

import datetime
import json
import random

from tests.support import at, make_delivery, make_message
from tillstream.schemas import DIMENSIONS, HISTORY, TableSpec

HOT_ACCOUNT_ID = 1
_DISTRICTS = [1, 1, 1, 2, 3, 4, 99, None]
_ACCOUNTS = [HOT_ACCOUNT_ID] * 12 + [*range(2, 24), 100, 101, -5, 2**63 - 1, None]
_LABELS = ["young", "adult", "adult ", "Senior", "", "a|b", 'say "hi"', "\\N", None]
_OPERATIONS = ["withdrawal"] * 3 + [
    "card_payment",
    "deposit",
    "transfer_in",
    "transfer_out",
]
_OPERATIONS += ["Deposit", " x", "cash|desk", "dépôt", "", "NaN", None]
_PURPOSES = ["loan"] * 4 + [
    "fuel",
    " Fuel ",
    "CAFÉ",
    "café",
    "cafe",
    "unspecified",
    " ",
    "",
    "x" * 300,
    None,
]
_AMOUNTS = ["10.00"] * 8 + [
    "20.00",
    "25.50",
    "0.01",
    "0.00",
    "-7.25",
    "400.00",
    "3000000000.75",
    None,
]
_BALANCES = [
    "-20.00",
    "-10.00",
    "0.00",
    "10.00",
    "20.00",
    "30.00",
    "123456789.12",
    None,
]
_EDGE_CASE_DATES = [
    "229",
    "000229",
    "010229",
    "101",
    "11231",
    "011231",
    "020101",
    "991301",
    "990100",
    "0",
]
_EDGE_CASE_DATES += [
    "0010101",
    "2001-01-01",
    " 10101",
    "010101\n",
    "０１０１０１",
    "",
    None,
]


def _random_date(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_DATES)
    day = datetime.date(2000, 10, 31) + datetime.timedelta(
        30 * rng.randrange(15) + rng.choice([0, 0, 1, 3, 4])
    )
    text = day.strftime("%y%m%d")
    return text.lstrip("0") if rng.random() < 0.2 else text


def _random_transaction(rng: random.Random) -> dict:
    return {
        "trans_id": rng.choice(
            [None, -3, 2**62] + [rng.randrange(900) << rng.choice([0, 17])] * 20
        ),
        "account_id": rng.choice(_ACCOUNTS),
        "date": _random_date(rng),
        "type": rng.choice(["debit"] * 9 + ["credit"] * 6 + ["Debit", "", None]),
        "operation": rng.choice(_OPERATIONS),
        "amount": rng.choice(_AMOUNTS),
        "balance": rng.choice(_BALANCES),
        "k_symbol": rng.choice(_PURPOSES),
        "bank": rng.choice(["OWN"] * 6 + ["AB", "AB", " ab", "own", " ", "", None]),
        "account": rng.choice(
            ["1"] * 6 + [" +2 ", "2", str(rng.randrange(30)), "1.0", "9" * 20, "", None]
        ),
    }


def _random_dimension_row(rng: random.Random, spec: TableSpec, key: int) -> dict:
    values = {
        "district_id": rng.choice(_DISTRICTS),
        "district_name": rng.choice(["Alpha", "Alpha", "Bé;ta", " ", None]),
        "region_name": rng.choice(["North", "north", None]),
        "account_id": rng.choice(_ACCOUNTS[9:]),
        "frequency": rng.choice(["monthly", "monthly ", None]),
        "client_id": rng.choice([*range(1, 45), None]),
        "gender": rng.choice(["F", "M", "f", None]),
        "age": rng.choice([20, 999, None]),
        "age_levels": rng.choice(_LABELS),
        "amount": rng.choice(_AMOUNTS),
        "duration": rng.choice([1, 3, 12, 12, 2**31 - 1, 0, -1, None]),
        "payments": rng.choice(["10.00", "10.00", "3.33", "0.00", None]),
        "status": rng.choice(["A", "B", "C", "C", "D", "d", None]),
        "disp_id": rng.choice([*range(1, 50), None]),
        "type": rng.choice(["OWNER"] * 4 + ["DISPONENT", "owner", None]),
        **{name: _random_date(rng) for name in ("dt", "date", "issued")},
    }
    return {name: values.get(name) for name in spec.columns} | {spec.key: key}


def _random_payload(rng: random.Random, transaction: dict) -> str | bytes | None:
    fields = {
        name: float("nan") if value is None and rng.random() < 0.5 else value
        for name, value in transaction.items()
    }
    if transaction["amount"] and rng.random() < 0.7:
        fields["amount"] = float(transaction["amount"])
    if rng.random() < 0.2:
        edge_cases = [
            ("amount", "1,5"),
            ("amount", True),
            ("amount", " 1.5e1 "),
            ("trans_id", "7x"),
            ("Amount", 5),
        ]
        fields.update(
            [
                rng.choice(
                    [
                        *edge_cases,
                        ("meta", {"amount": [1, 2]}),
                        ("", None),
                        ("date", 229),
                    ]
                )
            ]
        )
    if rng.random() < 0.1:
        del fields[rng.choice(list(fields))]
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    corrupted_payloads = [
        None,
        "",
        " ",
        "{}",
        "null",
        "12",
        f"[{text}]",
        text[:-9],
        f" {text}\n",
        f"{text} x",
        text * 2,
    ]
    return (
        rng.choice([*corrupted_payloads, b'{"bank": "\xe9"}'])
        if rng.random() < 0.08
        else text
    )


def _random_messages(rng: random.Random, history: list[dict]) -> list[tuple]:
    offset, rows = -(2**42), []
    for i in range(700):
        offset += rng.choice([1, 2, 100_000, 2**36])
        transaction = (
            rng.choice(history[:300])
            if rng.random() < 0.6
            else _random_transaction(rng)
        )
        seconds = 300 * (i // 15 - 20) + rng.choice(
            [0, 0, 0, 1e-6, -1e-6, 10, 59, -600, -3600, -90_000]
        )
        rows.append(make_message(offset, _random_payload(rng, transaction), seconds))
    rng.shuffle(rows)
    return rows


def _random_csv_lines(
    rng: random.Random, spec: TableSpec, rows: list[dict], dirty: bool
) -> list[str]:
    columns = rng.sample([*spec.columns, "note"], len(spec.columns) + 1)
    if dirty and rng.random() < 0.3:
        columns[-1] = columns[0]

    def format_line(cells: list) -> str:
        texts = ["" if cell is None else str(cell) for cell in cells]
        needs_quotes = [
            rng.random() < 0.2 or spec.separator in text or '"' in text
            for text in texts
        ]
        quoted = [
            '"' + text.replace('"', '""') + '"' if quote else text
            for text, quote in zip(texts, needs_quotes)
        ]
        return spec.separator.join(quoted) + rng.choice(["", "\r"])

    lines = [
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + format_line([spec.header_of(name) for name in columns]),
        "",
        "\r",
    ]
    for row in rows:
        cells = [row.get(name, 'a;b,"c"') for name in columns]
        if dirty and rng.random() < 0.2:
            cells[rng.randrange(len(cells))] = rng.choice(
                [None, "12x", " ", " 7 ", "1.5", "9" * 20]
            )
        lines.append(format_line(cells))
        if dirty and rng.random() < 0.2:
            lines.append(
                rng.choice(
                    [
                        lines[-1],
                        format_line(cells[1:]),
                        format_line([*cells, 1]),
                        f'x"{lines[-1]}',
                        '"open',
                    ]
                )
            )
    if dirty and rng.random() < 0.1:
        lines[0] = rng.choice(['"open', ""])
    return lines


def _random_staged_lines(
    rng: random.Random, dimension_rows: dict[str, list[dict]]
) -> list[tuple]:
    lines = []
    for delivery_id, seconds in [(5, -3000), (3, 600), (4, 600), (9, 3600), (1, 4500)]:
        files = {"readme.txt": ["not a table", "at all"]}
        for spec in DIMENSIONS:
            rows = [
                _random_dimension_row(
                    rng, spec, rng.choice([*range(1, 50), 99, 100, 101])
                )
                for _ in range(12)
            ]
            files[spec.file_name] = _random_csv_lines(
                rng, spec, rows + dimension_rows[spec.name][:2], dirty=True
            )
        files[HISTORY.file_name] = _random_csv_lines(
            rng, HISTORY, [_random_transaction(rng) for _ in range(40)], dirty=True
        )
        lines += make_delivery(delivery_id, files, seconds)

    # The first delivery is valid; the second has foreign keys that reference rows in the first.
    for delivery_id, parent_key in [(700, 700), (800, 700)]:
        files = {}
        for spec in DIMENSIONS:
            row = _random_dimension_row(rng, spec, delivery_id) | dict.fromkeys(
                spec.parents, parent_key
            )
            null_parent_row = _random_dimension_row(
                rng, spec, delivery_id + 1
            ) | dict.fromkeys(spec.parents)
            existing_parent_row = _random_dimension_row(
                rng, spec, delivery_id + 2
            ) | dict.fromkeys(spec.parents, 1)
            files[spec.file_name] = _random_csv_lines(
                rng, spec, [row, null_parent_row, existing_parent_row], dirty=False
            )
        lines += make_delivery(delivery_id, files, 900)
    rng.shuffle(lines)
    return lines


def tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    sizes = dict(zip(DIMENSIONS, [5, 26, 40, 40, 45, 30]))
    dimension_rows = {
        spec.name: [_random_dimension_row(rng, spec, key + 1) for key in range(size)]
        for spec, size in sizes.items()
    }
    history = [_random_transaction(rng) for _ in range(1500)]
    history += [
        row | {"trans_id": 5_000 + i} for i, row in enumerate(history[:60])
    ] + history[40:120]
    history += [
        _random_transaction(rng) | {"account_id": 7, "date": date}
        for date in ("500101", "491231")
    ]
    return dimension_rows | {
        "trans_history": history,
        "trans_messages": _random_messages(rng, history),
        "staged_lines": _random_staged_lines(rng, dimension_rows),
        # One batch is empty, one starts out of order, and the last stops before the end of the topic.
        "topic_batches": [
            (3, -(2**41), at(-4000)),
            (5, -(2**42), at(600)),
            (8, 2**41, at(0)),
            (20, 2**42, at(4500)),
        ],
    }
