"""Table-driven tests for column expressions. The mojibake and fiscal access keys are synthetic."""

from __future__ import annotations

import math
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.compare import to_tuples
from tests.odd_tables import VALID_ACCESS_KEY
from tillroll.functions import amounts, dates, fiscal, text
from tillroll.operators import json_audit
from tillroll.sources.tables import inline_table


@pytest.fixture
def assert_maps(spark):
    """Assert that a column expression maps each input in a dict to its expected output."""

    def check(column_fn, cases, data_type="string"):
        df = inline_table(spark, [(value,) for value in cases], f"value {data_type}")
        assert dict(to_tuples(df.select("value", column_fn("value")))) == dict(
            to_tuples(cases.items())
        )

    return check


def test_comma_decimal(assert_maps):
    valid = {
        "12,5": 12.5,
        "-0,5": -0.5,
        "+2": 2.0,
        " 3,0 ": 3.0,
        "7.99": 7.99,
        "1e3": 1000.0,
    }
    non_finite = {"NaN": math.nan, "Infinity": math.inf}
    invalid = dict.fromkeys(
        ["1.234,56", "1,234,5", "", "abc", "1_0", "R$ 4,19", "--", None]
    )
    assert_maps(amounts.comma_decimal, valid | non_finite | invalid)


def test_grouped_decimal(assert_maps):
    valid = {
        "1.234,56": "1234.56",
        "7.99": "7.99",
        " R$ 4,19": "4.19",
        "R$-1 000": "-1000",
        "9" * 14 + ",9999": "9" * 14 + ".9999",
        "1.234": "1.234",
    }
    invalid = [
        "1,234,5",
        "1.2.3",
        "NaN",
        ",5",
        "5,",
        "1,23456",
        "9" * 15,
        "R$R$1",
        "1\n",
        None,
    ]
    expected = {raw: Decimal(parsed) for raw, parsed in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(amounts.grouped_decimal, expected)


@pytest.mark.parametrize(
    "values, total",
    [
        ([0.1] * 1000, 100.0),
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([1e9, 0.01, -1e9], 0.01),
        ([None, math.nan, math.inf, -math.inf], 0.0),
    ],
)
def test_total_spend_is_exact_to_the_cent(spark, values, total):
    df = inline_table(spark, [(value,) for value in values], "value double")
    assert df.agg(amounts.total_spend("value")).first()[0] == total


def test_purchase_time_parses_strictly_and_ignores_session_time_zone(assert_maps):
    valid = {
        "05/03/2024 10:11:12": datetime(2024, 3, 5, 10, 11, 12),
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "04/11/2018 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    invalid = [
        "31/02/2024 00:00:00",
        "1/2/2024 3:04:05",
        "05/03/2024",
        "05/03/2024 10:11:12-03:00",
        "05/03/2024 24:00:00",
        "05/03/2024 10:11:60",
        " 05/03/2024 10:11:12",
        "00/03/2024 10:11:12",
        "05/03/2024 10:11:12\n",
        "2024-03-05 10:11:12",
        "",
        None,
    ]
    assert_maps(dates.purchase_time, valid | dict.fromkeys(invalid))


def test_repaired_purchase_time(assert_maps):
    timestamp = datetime(2024, 3, 5, 10, 11, 12)
    cases = {
        " 05/03/2024 10:11:12 ": ("standard", timestamp),
        "5/03/2024 10:11:12": ("short", timestamp),
        "05/03/2024 10:11:12+09:00": ("offset", timestamp),
        "2024-03-05 10:11:12": ("iso", timestamp),
        "05/03/2024": ("date_only", datetime(2024, 3, 5)),
        **dict.fromkeys(
            ["5/3/2024", "31/2/2024 10:11:12", "yesterday"], ("invalid", None)
        ),
        **dict.fromkeys(["", "  ", None], ("missing", None)),
    }
    assert_maps(dates.repaired_purchase_time, cases)


def test_access_key_status(assert_maps):
    cases = {
        VALID_ACCESS_KEY: "ok",
        " ".join(re.findall("....", VALID_ACCESS_KEY)): "ok",
        VALID_ACCESS_KEY[:-1] + "0": "bad_check_digit",
        "0" * 44: "cnpj_mismatch",
        **dict.fromkeys(
            [VALID_ACCESS_KEY[1:], VALID_ACCESS_KEY + "\n", "x" * 44, "٣" * 44],
            "bad_format",
        ),
        **dict.fromkeys(["", "  ", None], "missing"),
    }
    assert_maps(
        lambda key: fiscal.access_key_status(key, lit("11.222.333/0001-44")), cases
    )
    assert_maps(
        lambda key: fiscal.access_key_status(key, lit("11.222")), {"0" * 44: "ok"}
    )


def test_pack_size(assert_maps):
    cases = {
        "leite 1l": (1.0, "l"),
        "SUCO 1,5 L UN": (1.5, "l"),
        "2 KG 500G": (0.5, "kg"),
        "350ML": (0.35, "l"),
        **dict.fromkeys(["6X350ML", "1  KG", "1KG.", "5 LATAS", "1L\n", None]),
    }
    assert_maps(text.pack_size, cases)


def test_fold_accents(assert_maps):
    cases = {
        "PÃO": "pao",
        "PA\u0303O": "pao",
        "Açaí\u00a0!": "acai\u00a0!",
        "": "",
        None: None,
    }
    assert_maps(text.fold_accents, cases)


def test_contains_word(assert_maps):
    cases = {"leit.": True, "(leit.)": True, "xleit. leit.": True, None: None}
    cases |= dict.fromkeys(["leite", "leit.1", "éleit.", "e\u0301leit."], False)
    assert_maps(lambda value: text.contains_word(value, lit("leit.")), cases)


def test_repaired_text(assert_maps):
    valid = ["PÃO", "MAÇÃ", "Chá de pêssego 🛒", "ORGÂNICO", "SABÃO"]
    mojibake = {value.encode().decode("cp1252"): value for value in valid}
    normalization_cases = {
        " A\u00a0 B\r\nC ": "A B C",
        "PA\u0303O": "PÃO",
        "": "",
        None: None,
    }
    unrecoverable = ["PRÃ\ufffdTICO"]
    unchanged = {value: value for value in valid + unrecoverable}
    assert_maps(text.repaired_text, mojibake | normalization_cases | unchanged)


def matches_by_regex(value: str, like_pattern: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"\\.|.", f"%{like_pattern.lower()}%", re.DOTALL)
    regex = "".join(wildcards.get(token, re.escape(token[-1])) for token in tokens)
    return re.fullmatch(regex, value.lower(), re.DOTALL) is not None


def test_json_file_validation(spark):
    cases = {
        " \n": ("empty", 0, 0),
        **dict.fromkeys(
            ['{"a": NaN}', '{"a": 1,}', "{'a': 1}", "[" * 10**5], ("malformed", 0, 0)
        ),
        **dict.fromkeys(["null", "[{}, 1]", '"x" {}'], ("not_receipts", 0, 0)),
        '{"purchase": [null]}\n{"purchase": 1}': ("trailing_data", 1, 1),
        '[{"purchase": {}}, {"purchase": [1, 2]}]': ("bad_purchase", 2, 2),
        '{"purchase": 1, "purchase": [{}]}': ("ok", 1, 1),
        "[]": ("ok", 0, 0),
    }
    validated_df = json_audit.with_validation_result(
        inline_table(spark, zip(cases), "body string")
    )
    assert dict(to_tuples(validated_df)) == cases


def test_field_profiling_keeps_last_duplicate_key(spark):
    json_suffix = '"\\u0061": null, "purchase": [{"b c": {"deep": 1}}, {"b c": {}}, 3]}'
    bodies = [('{"a": 1, ' + json_suffix,), ("{" + json_suffix,)]
    expected_fields = (
        "receipt null a",
        "receipt array purchase",
        "item object b c",
        "item object b c",
    )
    result_df = json_audit.with_fields(inline_table(spark, bodies, "body string"))
    assert to_tuples(result_df.select("fields")) == [(expected_fields,)] * 2
