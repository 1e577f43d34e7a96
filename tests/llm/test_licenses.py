"""Test licence detection across formats. Copyright holders and surrounding text are synthetic."""

import re
import textwrap

from tests.helpers import collect_by_key, create_df, get_query_plan
from tests.llm.samples import create_documents_df, generate_text
from tillhouse.llm import license_texts, licenses


def test_matches_equivalent_wording_but_not_modified_terms(spark):
    british_mit = license_texts.MIT.replace("sublicense", "sub-licence").replace(
        "HOLDERS", "OWNERS"
    )
    commented_bsd = textwrap.indent(
        textwrap.fill(license_texts.BSD_3_CLAUSE.upper(), 31), " * "
    )
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2031 A. Nobody\r\n\r\n{british_mit}",
            ["MIT"],
            "permissive",
            True,
        ),
        (
            f"/* © Example Ltd. All rights reserved.\n{commented_bsd} */",
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        (
            re.sub(r"\d\. ", "- ", license_texts.BSD_2_CLAUSE),
            ["BSD-2-Clause"],
            "permissive",
            True,
        ),
        (license_texts.ISC.replace(" and ", " & "), ["ISC"], "permissive", True),
        (license_texts.BSD_2_CLAUSE.replace("permitted", "forbidden"), [], None, False),
        (
            f"{generate_text(1, 100_000)}\nLicenced under CC BY-NC 4.0!",
            ["CC-BY-NC-4.0"],
            "restricted",
            False,
        ),
        (
            f"{generate_text(2, 9)}\n\n{license_texts.MPL_HEADER}\n\n{generate_text(3, 9)}",
            ["MPL-2.0"],
            "copyleft",
            False,
        ),
        (
            "Copyright 2031 Nobody. Released under GPLv3\nLicense: MIT",
            ["GPL-3.0", "MIT"],
            "copyleft",
            False,
        ),
        (
            "Text\n(c) 2031 Nobody. All rights reserved.",
            ["All-Rights-Reserved"],
            "proprietary",
            False,
        ),
        ("This is not released under the MIT License.", [], None, False),
        *((text, [], None, False) for text in (None, "", "Copyright 2031 Nobody")),
    ]
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    result_df = licenses.scan_licenses(
        create_documents_df(spark, [*rows, rows[0], (None, cases[2][0])])
    )
    expected = {doc_id: case[1:] for doc_id, case in enumerate(cases)} | {
        None: cases[2][1:]
    }
    assert (
        collect_by_key(result_df, "doc_id", "licenses", "terms", "is_license_text")
        == expected
    )
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas")
        if keyword in get_query_plan(result_df)
    ]


def test_custom_catalog_allows_ties_and_nulls(spark):
    entries = [
        ("A", "permissive", "Use it."),
        ("B", "copyleft", "USE IT"),
        ("C", None, None),
    ]
    catalog = create_df(spark, entries * 2, "license string, terms string, text string")
    result_df = licenses.scan_licenses(
        create_documents_df(spark, [(1, "use it!"), (2, "")]), catalog
    )
    assert collect_by_key(result_df, "doc_id", "licenses", "terms") == {
        1: (["A", "B"], "copyleft"),
        2: ([], None),
    }


def test_long_licenses_from_directory_extend_builtin_catalog(spark, tmp_path):
    text = "\n\n".join(generate_text(seed, 300) for seed in range(20))
    (tmp_path / "copyleft").mkdir()
    (tmp_path / "copyleft" / "Long-1.0.txt").write_text(
        f"Copyright 2031 Nobody\n{text}"
    )
    (tmp_path / "copyleft" / "Empty").touch()
    rows = [
        (1, textwrap.fill(text.upper(), 50)),
        (2, f"{text} not"),
        (3, license_texts.MIT),
    ]
    catalog = licenses.read_catalog(spark, str(tmp_path))
    result_df = licenses.scan_licenses(
        create_documents_df(spark, [*rows, (4, "")]), catalog
    )
    assert collect_by_key(result_df, "doc_id", "licenses", "terms") == {
        1: (["Long-1.0"], "copyleft"),
        2: ([], None),
        3: (["MIT"], "permissive"),
        4: ([], None),
    }
