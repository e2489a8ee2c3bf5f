"""Test column expressions against pure Python reference implementations."""

import base64
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlens.functions import dates, lists, numbers, text, windows1250
from rosterlens.functions.identity import (
    extract_first_user_name,
    decode_sign_in_payload,
)
from tests.messy import MALFORMED_SIGN_INS
from tests.support import reference_id_list, reference_integer, encode_sign_in

INT64_BOUNDARY_VALUES = [
    str(sign * (2**63 + offset))
    for sign in (1, -1)
    for offset in (
        0,
        *(10**power for power in range(19)),
        *(-(10**power) for power in range(19)),
    )
]
TEXT_FRAGMENTS = [
    "7",
    "0",
    "007",
    "+",
    "-",
    ",",
    ", ",
    " ",
    "\t",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1f",
    "\x00",
]
INVALID_FRAGMENTS = [".", "x", "e3", "L", "٣"]


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [row[1] for row in sorted(df.select("place", column_fn("value")).collect())]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True))
def test_integer_and_id_list_parsing_match_python_reference(spark, rng):
    tokens = [
        *TEXT_FRAGMENTS * 3,
        *INVALID_FRAGMENTS,
        *rng.sample(INT64_BOUNDARY_VALUES, 5),
    ]
    inputs = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(1_500)]
    assert evaluate(spark, numbers.parse_id_list, inputs) == [
        reference_id_list(value) for value in inputs
    ]
    assert evaluate(spark, numbers.parse_integer, inputs) == [
        reference_integer(value) for value in inputs
    ]


def test_parse_id_list_returns_null_when_no_token_fits_int64(spark):
    inputs = [
        *INT64_BOUNDARY_VALUES,
        *(f"x, {value}" for value in INT64_BOUNDARY_VALUES),
        "0" * 40 + "1",
        None,
    ]
    assert evaluate(spark, numbers.parse_id_list, inputs) == [
        reference_id_list(value) for value in inputs
    ]


def test_parse_id_list_does_not_truncate_long_lists(spark):
    valid_ids = ", ".join(map(str, range(50_000)))
    expected = [list(range(50_000)), [*range(50_000), None]]
    assert (
        evaluate(spark, numbers.parse_id_list, [valid_ids, valid_ids + ", x"])
        == expected
    )


def test_is_member_never_returns_null(spark):
    cases = [([1], 1), ([1, None], 2), (None, 1), ([None], None), (None, None)]
    df = spark.createDataFrame(cases, "ids array<bigint>, idno bigint")
    actual = [row[0] for row in df.select(lists.is_member("ids", "idno")).collect()]
    assert actual == [True, False, False, False, False]


def test_parse_date_accepts_only_valid_dates(spark):
    valid_dates = {"2.10.2023": date(2023, 10, 2), "29.02.2024": date(2024, 2, 29)}
    invalid_dates = [
        "29.2.2023",
        "0.1.2023",
        "1.13.2023",
        " 2.10.2023",
        "2.10.2023\n",
        "2.10.23",
        "",
        None,
    ]
    expected = [*valid_dates.values(), *[None] * len(invalid_dates)]
    assert evaluate(spark, dates.parse_date, [*valid_dates, *invalid_dates]) == expected


def test_parse_minute_of_day_accepts_only_valid_times(spark):
    inputs = ["00:00", "23:59", "24:00", "9:00", "09:60", "09:00 ", None]
    assert evaluate(spark, dates.parse_minute_of_day, inputs) == [0, 1439, *[None] * 5]


def test_academic_year_starts_in_august(spark):
    timestamps = [
        datetime(2024, 7, 31, 23, 59),
        datetime(2024, 8, 1),
        datetime(2025, 1, 1),
    ]
    assert evaluate(spark, dates.academic_year, timestamps, "timestamp_ntz") == [
        2023,
        2024,
        2024,
    ]


def test_parse_name_list_preserves_commas_and_apostrophes(spark):
    names = " 'A B, Ph.D.', 'C D'Arcy' "
    assert evaluate(spark, text.parse_name_list, [names, None]) == [
        ["A B, Ph.D.", "C D'Arcy"],
        None,
    ]


def test_file_labels_are_path_safe_and_unique(spark):
    values = ["KA", "ka", "KÁ", "../KA", "K/A", "K_A", "", None, "x" * 500, "x" * 501]
    labels = evaluate(spark, text.to_unique_file_label, values)
    assert len({label.lower() for label in labels}) == len(values)
    assert all(label.isascii() and not {".", "/"} & set(label) for label in labels)
    assert max(map(len, labels)) < 200


def primary_user_name(payload):
    return extract_first_user_name(decode_sign_in_payload(payload))


def test_extracts_first_user_name_only_from_valid_sign_in(spark):
    payloads = [encode_sign_in("Šárka"), *MALFORMED_SIGN_INS]
    assert evaluate(spark, primary_user_name, payloads) == [
        "Šárka",
        *[None] * len(MALFORMED_SIGN_INS),
    ]


def test_sign_in_payload_must_be_single_json_value(spark):
    # Synthetic sign-in documents for this test.
    roles = '"userInfo":[{"userName":"ann"}]'
    valid_docs = [
        f"{{{roles}}} \n",
        f'{{"a":1,"a":2,{roles}}}',
        '{"userInfo":[{"a":1,"a":2,"userName":"ann"},7]}',
    ]
    invalid_docs = [
        f"{{{roles}}}{suffix}" for suffix in (",1", "] junk", ",1] junk", " {}", ",")
    ]
    invalid_docs += [
        f"{{{roles}}}".replace('"', "'"),
        f"[{{{roles}}}]",
        '{"userInfo":["{\\"userName\\":\\"ann\\"}"]}',
    ]
    payloads = [
        base64.b64encode(doc.encode()).decode() for doc in valid_docs + invalid_docs
    ]
    assert evaluate(spark, primary_user_name, payloads) == ["ann"] * len(valid_docs) + [
        None
    ] * len(invalid_docs)


def test_windows_1250_matches_python_codec(spark):
    characters = [*map(chr, range(0x300)), *map(chr, range(0x2010, 0x2130)), "𝛑"]
    encodable = [c for c in characters if c.encode("cp1250", "ignore")]
    assert evaluate(spark, windows1250.is_encodable, characters) == [
        c in encodable for c in characters
    ]
    [carrier_text] = evaluate(spark, windows1250.to_carrier, ["".join(encodable)])
    assert carrier_text.encode(windows1250.CARRIER_ENCODING) == "".join(
        encodable
    ).encode("cp1250")
