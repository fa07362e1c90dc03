"""A bank dataset small enough to verify by hand. All rows and malformed messages are synthetic."""

from __future__ import annotations

from tests.support import make_message

DIMENSION_ROWS = {
    "districts": [(1, "Alpha", "North"), (2, "Beta", "South"), (3, "Gamma", "South")],
    "accounts": [
        (10, 1, "monthly", "930101"),
        (20, 2, "weekly", "930115"),
        (30, 3, "monthly", "930210"),
    ],
    "bank_clients": [
        (1, 1, "F", 25, "young"),
        (2, 1, "F", 28, "young"),
        (3, 1, "M", 60, "senior"),
        (4, 2, "F", 22, "young"),
    ],
    "loans": [(500, 10, "940105", 1200, 12, 100, "A")],
    "dispositions": [
        (100, 1, 10, "OWNER"),
        (101, 2, 10, "DISPONENT"),
        (102, 4, 20, "OWNER"),
        (103, 3, 30, "OWNER"),
    ],
    "cards": [(900, 100, "classic", "951107")],
}

# The same rows as CSV files.
DIMENSION_FILES = {
    "district.csv": "A1;A2;A3;A4\n1;Alpha;North;1000\n2;Beta;South;2000\n3;Gamma;South;3000\n",
    "account.csv": (
        "\N{BYTE ORDER MARK}date;account_id;district_id;frequency\r\n"
        '930101;10;1;"monthly"\r\n930115;20;2;weekly\r\n\r\n930210;30;3;monthly\r\n'
    ),
    "client.csv": (
        "client_id,district_id,gender,age,age_levels\n"
        "1,1,F,25,young\n2,1,F,28,young\n3,1,M,60,senior\n4,2,F,22,young"
    ),
    "loan.csv": "loan_id;account_id;date;amount;duration;payments;status\n500;10;940105;1200;12;100.00;A\n",
    "disposition.csv": (
        "disp_id,client_id,account_id,type\n100,1,10,OWNER\n101,2,10,DISPONENT\n102,4,20,OWNER\n103,3,30,OWNER\n"
    ),
    "card.csv": "card_id,disp_id,type,issued\n900,100,classic,951107\n",
}

BATCHES = [
    [
        make_message(
            0,
            '{"trans_id":1,"account_id":10,"date":930105,"operation":"deposit","amount":100.5}',
        ),
        make_message(
            1,
            '{"trans_id":2,"account_id":20,"date":940110,"operation":"withdrawal","amount":40.0}',
        ),
        make_message(
            2,
            '{"trans_id":3,"account_id":30,"date":930220,"operation":NaN,"amount":10.25}',
        ),
    ],
    [
        make_message(
            3,
            '{"trans_id":1,"account_id":10,"date":930105,"operation":"deposit","amount":100.5}',
        ),
        make_message(
            4,
            '{"trans_id":4,"account_id":99,"date":940201,"operation":"deposit","amount":7.0}',
        ),
        make_message(
            5,
            '{"trans_id":5,"account_id":20,"date":229,"operation":"withdrawal","amount":"abc"}',
        ),
    ],
    [
        make_message(
            6,
            '{"trans_id":null,"account_id":20,"date":930230,"operation":"deposit","amount":3.0}',
        ),
        make_message(7, "{broken"),
    ],
]
MESSAGES = [row for batch in BATCHES for row in batch]

EXPECTED_MONTHLY_TREND = [(1, 3, 241.0), (2, 3, 17.25), (None, 0, 3.0)]
EXPECTED_YEARLY_TREND = [
    (1993, 3, 211.25),
    (1994, 2, 47.0),
    (2000, 1, None),
    (None, 0, 3.0),
]
EXPECTED_BY_AGE_GENDER = [("young", "F", 445 / 6), ("senior", "M", 100.5)]
EXPECTED_OPS_TOTALS = [("deposit", 211.0), ("withdrawal", 40.0), (None, 10.25)]
