"""Account-level jobs: balances, payment patterns, loans and cards.

Transactions can be heavily skewed towards one account. Before sorting, the jobs either pre-aggregate each
account to one row per day or month, so the date range bounds its row count, or split it into blocks.
"""
