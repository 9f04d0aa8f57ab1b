import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm.license_expressions import evaluate_license_expression
from lakewarden.llm.license_scan import PERMISSIVE_LICENSES, scan_licenses
from tests.llm.corpus import collect_sorted_by_id, make_documents

EXPRESSIONS = st.recursive(
    st.sampled_from(["mit", "gpl", "gpl with linking", "gpl with other"]),
    lambda inner: st.tuples(inner, st.sampled_from([" and ", " or "]), inner).map(
        "".join
    )
    | inner.map("({})".format),
)


def permits(license, exception):
    return license == "mit" or exception == "linking"


@settings(max_examples=300)
@given(EXPRESSIONS)
def test_expression_evaluation_matches_python_eval(expression):
    python_expr = expression.replace("gpl with linking", "True").replace(
        " with other", ""
    )
    result = evaluate_license_expression(f"{expression} */", permits)
    assert result.permitted == eval(python_expr, {"mit": True, "gpl": False})
    assert result.expression.lower() == expression
    assert result.licenses == {name for name in ("mit", "gpl") if name in expression}


@pytest.mark.parametrize(
    "line",
    [
        *("", "and", "mit and", "mit or or gpl", "(mit", "mit)", "()"),
        *("(mit or gpl) with x", "a with b with c"),
    ],
)
def test_rejects_malformed_expressions(line):
    assert evaluate_license_expression(line, permits) is None


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert evaluate_license_expression(
        "(" * 5000 + "mit" + ")" * 5000, permits
    ).permitted


def test_labels_notices_and_spdx_tags_and_checks_allowlist(spark):
    cases = {
        "Under the\n * MIT\n * License.": (["mit"], True, 0.75),
        "Permit license, MIT licensed, émit license, MIT": ([], None, 0.0),
        "license: GNU Lesser General Public License": (["lgpl"], False, 0.9375),
        "CC BY-NC-SA 4.0; Apache License": (["apache", "cc-by-nc-sa"], False, 0.9375),
        "// SPDX-License-Identifier: (MIT OR GPL-2.0+) AND BSD-3-Clause\nor gpl": (
            ["bsd", "gpl", "mit"],
            True,
            1.0,
        ),
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0.": (
            ["gpl"],
            True,
            1.0,
        ),
        "SPDX-License-Identifier: ISC SPDX-License-Identifier: MIT AND": (
            ["isc", "unreadable"],
            False,
            1.0,
        ),
        None: ([], None, 0.0),
    }
    allowlist = PERMISSIVE_LICENSES | {"gpl with classpath-exception-2.0"}
    rows = collect_sorted_by_id(scan_licenses(make_documents(spark, cases), allowlist))
    assert [(row.labels, row.permitted, row.confidence) for row in rows] == [
        *cases.values()
    ]
    assert [(finding.phrase, finding.word) for finding in rows[2].findings] == [
        ("lesser general public license", 2),
        ("general public license", 3),
    ]


def test_finds_all_phrase_occurrences_in_long_text(spark):
    text = "mit license " * 2 + "x " * 400_000 + "mit_license"
    (row,) = scan_licenses(make_documents(spark, [text])).collect()
    assert ([finding.word for finding in row.findings], row.n_words) == (
        [0, 2, 400_004],
        400_006,
    )
