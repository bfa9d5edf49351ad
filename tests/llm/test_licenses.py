from __future__ import annotations

import re
import textwrap

import pyarrow as pa

from retail_star.llm.jobs import file_licenses
from retail_star.llm.license_templates import RESERVED, TEMPLATES
from retail_star.llm.licenses import UNKNOWN, scan_licenses
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_prose,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir

# The copyright holder and all files are fictional.
COPYRIGHT = "Copyright (c) 2021 Jo Doe. All rights reserved."


def make_files_df(spark, files):
    paths, texts = (
        pa.array([entry[i] for entry in files], pa.string()) for i in range(2)
    )
    table = pa.table(
        {
            "doc_id": pa.array(range(len(files)), pa.int64()),
            "path": paths,
            "text": texts,
        }
    )
    extra_columns = [
        f"'extra' AS {name}" for name in CLASHING_COLUMNS if name != "path"
    ]
    return spark.createDataFrame(table).selectExpr("*", *extra_columns)


def as_comment(text):
    return (
        "\n".join(f" * {line}" for line in [COPYRIGHT, "", *textwrap.wrap(text, 72)])
        + "\nint main() { return 0; }"
    )


def test_detects_rewrapped_headers_license_files_and_short_notices(spark):
    cases = [
        (
            "a.txt",
            f"{generate_prose(1, 50_000)} Released under the MIT licence. {generate_prose(2, 50)}",
            "MIT",
        ),
        ("a.txt", "Licensed### under$$$ CC%%% BY-NC&&& 4.0.***", "CC-BY-NC-4.0"),
        ("a.txt", "This work is licensed under CC BY 4.0", "CC-BY-4.0"),
        ("a.py", "# SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1"),
        (
            "a.py",
            f"# {COPYRIGHT}\n# Licensed under the Apache License v2",
            "Apache-2.0",
        ),
        ("a.py", f"# {COPYRIGHT}", RESERVED),
        (
            "a.txt",
            "Her driving license was suspended, and the warranty had run out.",
            None,
        ),
        ("a.txt", "Licensed under the Frobnicator License.", None),
        ("license.py", "def check_license(key): return key", None),
        (
            "x/COPYING",
            f"  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n{generate_prose(3, 3000)}",
            "GPL-2.0",
        ),
    ]
    for name, (*_, text) in TEMPLATES.items():
        if len(text) > 150:
            cases += [
                (f"{name}/LICENSE.md", f"{COPYRIGHT}\n\n{text}", name),
                ("a.c", as_comment(text), name),
            ]
    actual = collect_sorted_rows(
        scan_licenses(make_files_df(spark, cases)).select("doc_id", "license")
    )
    assert actual == [(doc_id, name) for doc_id, (*_, name) in enumerate(cases)]


def test_inherits_from_nearest_license_file(spark, as_on_a_cluster):
    mit = TEMPLATES["MIT"][-1]
    isc = TEMPLATES["ISC"][-1]
    cases = [
        ("app/LICENSE", mit, "MIT", "license_file", None),
        ("app/src/deep/a.py", "code", "MIT", "inherited", "/app/"),
        ("app/src/deep/a.py", "code", "MIT", "inherited", "/app/"),
        ("./app//b.py", None, "MIT", "inherited", "/app/"),
        ("app/c.py", "Licensed under the ISC License.", "ISC", "notice", None),
        ("app/vendor/LICENSE-MIT", mit, "MIT", "license_file", None),
        ("app/vendor/COPYING", isc, "ISC", "license_file", None),
        ("app\\vendor\\lib\\d.c", "code", "ISC AND MIT", "inherited", "/app/vendor/"),
        (
            "app/own/licence.txt",
            "Ask before using this.",
            UNKNOWN,
            "license_file",
            None,
        ),
        ("app/own/e.py", "", UNKNOWN, "inherited", "/app/own/"),
        ("blank/LICENSE", None, UNKNOWN, "license_file", None),
        ("application/f.py", "code", None, "none", None),
        (None, "Released under the MIT License.", "MIT", "notice", None),
        *(
            (path, text, None, "none", None)
            for path in (None, "")
            for text in EDGE_CASE_TEXTS
        ),
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_files_df(spark, cases)).select(
            "doc_id", "path", "license", "origin", "inherited_from"
        )
    )
    assert actual == [
        (doc_id, path, *expected) for doc_id, (path, _, *expected) in enumerate(cases)
    ]


def test_inherits_root_license_with_custom_templates(spark):
    files_df = make_files_df(
        spark, [("LICENSE", "Share freely with friends."), ("a/b", "text")]
    )
    licenses_df = scan_licenses(
        files_df, {"Friendly": ["share freely with friends"], "Other": ["keep it"]}
    )
    assert collect_sorted_rows(licenses_df.filter("doc_id = 1")) == [
        (1, "a/b", "Friendly", 1.0, "inherited", "/")
    ]


def test_detects_notices_without_legal_keywords(spark):
    cases = [
        ("a.txt", "Content is available under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        (
            "a.txt",
            f"{generate_prose(4, 200)} Released under CC BY-NC 4.0. {generate_prose(5, 50)}",
            "CC-BY-NC-4.0",
        ),
        ("a.py", "# CC0 1.0 Universal", "CC0-1.0"),
        ("a.txt", "Released under MIT.", "MIT"),
        ("a.txt", "Mit oder ohne Zucker? Mit.", None),
        *(("a.txt", text, name) for name, texts in TEMPLATES.items() for text in texts),
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_files_df(spark, cases)).select("doc_id", "license")
    )
    assert actual == [(doc_id, name) for doc_id, (*_, name) in enumerate(cases)]


def test_custom_templates_match_outside_license_files(spark):
    files_df = make_files_df(
        spark, [("a.txt", "Some notes. Share freely with friends.")]
    )
    licenses_df = scan_licenses(
        files_df, {"Friendly": ["share freely with friends"], "Other": ["keep it"]}
    )
    assert collect_sorted_rows(licenses_df.select("license", "origin")) == [
        ("Friendly", "notice")
    ]


def test_combines_multiple_licenses_in_one_file(spark):
    apache = "Licensed under the Apache License, Version 2.0."
    mit = TEMPLATES["MIT"][-1]
    gpl = f"{TEMPLATES['GPL-3.0'][1]}\n\n13. Use with the GNU Affero General Public License."
    cases = [
        (
            "a.txt",
            f"{apache} {generate_prose(6, 200)} Licensed under CC BY-NC 4.0. {apache}",
            "Apache-2.0 AND CC-BY-NC-4.0",
        ),
        (
            "a.py",
            "# Licensed under CC BY-NC 4.0.\n# Licensed under CC BY-SA 4.0.",
            "CC-BY-NC-4.0 AND CC-BY-SA-4.0",
        ),
        (
            "a.c",
            f"{as_comment(mit)}\n{as_comment(TEMPLATES['BSD-3-Clause'][-1])}",
            "BSD-3-Clause AND MIT",
        ),
        ("gnu/COPYING", gpl, "GPL-3.0"),
        ("both/LICENSE", f"{mit}\n\n{apache}", "Apache-2.0 AND MIT"),
        ("both/LICENSE-MIT", mit, "MIT"),
        ("both/a.py", "code", "Apache-2.0 AND MIT"),
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_files_df(spark, cases)).select("doc_id", "license")
    )
    assert actual == [(doc_id, name) for doc_id, (*_, name) in enumerate(cases)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).count() == 0


def test_detects_notices_in_sample(spark):
    license_by_keyword = {
        "MIT": "MIT",
        "APACHE": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
        "RESERVED": RESERVED,
    }
    pattern = re.compile(
        r"(?:UNDER\W+(?:THE|CC)|RIGHTS)\W+(MIT|APACHE|GNU|BY-NC|RESERVED)"
    )
    texts = load_sample_texts("sf0.01")
    expected = {
        doc_id: license_by_keyword[match[1]]
        for doc_id, text in texts.items()
        if (match := pattern.search(text.upper()))
    }
    actual = dict(
        collect_sorted_rows(
            file_licenses(spark, sample_dir("sf0.01")).select("doc_id", "license")
        )
    )
    assert len(expected) > 10 and actual == dict.fromkeys(texts) | expected
