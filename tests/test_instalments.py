"""Instalments worked out by hand."""

from counterbook.operators.instalments import instalment_cents


def test_last_instalment_pays_the_rest():
    # 100.00 at 12 % a year: 1 % a month; 60.00 a month
    assert list(instalment_cents(10_000, 1200, 12, 6_000)) == [(1, 6_000, 100, 5_900, 4_100), (2, 4_141, 41, 4_100, 0)]


def test_tenure_ends_with_what_is_left():
    assert list(instalment_cents(10_000, 0, 2, 1_000)) == [(1, 1_000, 0, 1_000, 9_000), (2, 9_000, 0, 9_000, 0)]


def test_half_a_cent_of_interest_is_rounded_up():
    assert next(instalment_cents(50, 1200, 9, 20))[2] == 1
