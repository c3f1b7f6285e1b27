"""Tests for license detection. All repositories and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from ledgersift.llm.license_templates import ALL_RIGHTS_RESERVED, NOTICES
from ledgersift.llm.licenses import match_templates, scan_licenses
from tests.comparing import collect_rows
from tests.llm.corpora import make_df, get_executed_plan

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
SAMPLE_CODE = "def area(width, height):\n    return width * height\n" * 20


def header(license_id, comment_prefix):
    lines = [
        "Copyright (c) 2020 Example Widgets. All rights reserved.",
        "",
        *textwrap.wrap(NOTICES[license_id], 72),
    ]
    return "".join(f"{comment_prefix} {line}\n" for line in lines)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "red red licence one"),
        ("A", "red thing"),
        ("B", "blue license v 2.0"),
    ]
    passages = ["the red license one red", "Blue License, v 2.0", "nothing shared"]

    def count_terms(text):
        words = re.findall(r"\w+(?:\.\d+)?", text.lower().replace("licence", "license"))
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = {
            term: len(
                {name for name, template in templates if term in count_terms(template)}
            )
            for term in count_terms(text)
        }
        idf = {
            term: 1 + math.log(3 / (1 + count)) if count else 1
            for term, count in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        term_weights = vectorize(text).items()
        return max(
            (sum(w * vectorize(template).get(t, 0) for t, w in term_weights), name)
            for name, template in templates
        )

    passages_df = make_df(spark, enumerate(passages), "passage long, text string")
    matches = match_templates(
        passages_df, make_df(spark, templates, "license string, text string"), 0.1
    ).rows
    expected = [
        (i, pytest.approx(find_best_match(text)[0]), find_best_match(text)[1])
        for i, text in enumerate(passages[:2])
    ]
    assert (
        sorted(collect_rows(matches.select("passage", "similarity", "license")))
        == expected
    )


def test_detects_notices_anywhere_in_a_file(spark):
    cases = [
        (header(name, comment_prefix) + SAMPLE_CODE, name)
        for name in NOTICES
        for comment_prefix in ("#", " *")
    ]
    cases += [
        (SAMPLE_CODE * 3000 + "Released under the MIT Licence.", "MIT"),
        (
            f"{SAMPLE_CODE}Some words. Licensed under CC BY-NC 4.0. More words follow here.\n{SAMPLE_CODE}",
            "CC-BY-NC-4.0",
        ),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.",
            "CC-BY-SA-3.0",
        ),
        (
            "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n" + SAMPLE_CODE,
            "CC0-1.0",
        ),
        (
            "  GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007\n\n"
            + SAMPLE_CODE,
            "LGPL-3.0",
        ),
        ("Released under the GNU Free Documentation License, Version 1.2.", "GFDL-1.2"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("// SPDX-License-Identifier: LGPL-2.1-or-later\n" + SAMPLE_CODE, "LGPL-2.1"),
        ("Copyright 2021 Example Press. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("Licensed under the Example Proprietary License.", None),
        ("She renewed her driving license and asked for permission to park.", None),
        (SAMPLE_CODE, None),
    ]
    result = scan_licenses(
        make_df(
            spark,
            [(i, "r", f"{i}.py", text) for i, (text, _) in enumerate(cases)],
            FILES_SCHEMA,
        )
    )
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
    assert sorted(collect_rows(result.select("doc_id", "license"))) == [
        (i, name) for i, (_, name) in enumerate(cases)
    ]


def test_files_inherit_license_from_nearest_directory(spark, large_plans):
    root_license = ("MIT", "inherited", "LICENSE")
    no_license = (None, None, None)
    cases = [
        ("a", "LICENSE", header("MIT", ""), ("MIT", "license file", "LICENSE")),
        ("a", "main.py", SAMPLE_CODE, root_license),
        ("a", "main.py", SAMPLE_CODE, root_license),
        ("a", "/x//./y/z/deep.py", None, root_license),
        ("a", "x/license.py", "", root_license),
        ("a", "x/license_check.py", "", root_license),
        (
            "a",
            "lib/COPYING.txt",
            NOTICES["GPL-2.0"],
            ("GPL-2.0", "license file", "lib/COPYING.txt"),
        ),
        (
            "a",
            "lib/LICENSE-MIT",
            "MIT License",
            ("MIT", "license file", "lib/LICENSE-MIT"),
        ),
        (
            "a",
            "lib\\sub\\tool.c",
            SAMPLE_CODE,
            ("GPL-2.0", "inherited", "lib/COPYING.txt"),
        ),
        ("a", "lib/sub/own.c", header("ISC", "//"), ("ISC", "notice", "lib/sub/own.c")),
        ("a", "library/other.c", SAMPLE_CODE, root_license),
        (
            "a",
            "vendor/LICENCE.md",
            "Ask us first.",
            ("NOASSERTION", "license file", "vendor/LICENCE.md"),
        ),
        (
            "a",
            "vendor/blob.c",
            SAMPLE_CODE,
            ("NOASSERTION", "inherited", "vendor/LICENCE.md"),
        ),
        ("a", None, SAMPLE_CODE, no_license),
        ("a", "", "MIT License", ("MIT", "notice", "")),
        ("b", "lib/tool.c", SAMPLE_CODE, no_license),
        (None, "LICENSE", NOTICES["MPL-2.0"], ("MPL-2.0", "license file", "LICENSE")),
        (None, "d/e.c", SAMPLE_CODE, ("MPL-2.0", "inherited", "LICENSE")),
        *(
            ("a", f"many/{number % 40}/{number}.c", SAMPLE_CODE, root_license)
            for number in range(100)
        ),
    ]
    result = scan_licenses(
        make_df(spark, [(None, *case[:3]) for case in cases], FILES_SCHEMA)
    )
    actual = collect_rows(
        result.select("repo", "path", "license", "origin", "license_path")
    )
    assert Counter(actual) == Counter(
        (repo, path, *expected) for repo, path, _, expected in cases
    )


def test_lists_all_licenses_of_a_file_or_directory(spark):
    cases = [
        (
            "a.c",
            "// SPDX-License-Identifier: (MIT AND GPL-3.0-only)",
            ["GPL-3.0", "MIT"],
        ),
        (
            "b.txt",
            f"{NOTICES['MIT']}\nLicensed under CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("dual/LICENSE-MIT", NOTICES["MIT"], ["MIT"]),
        ("dual/LICENSE-APACHE", NOTICES["Apache-2.0"], ["Apache-2.0"]),
        ("dual/lib.rs", SAMPLE_CODE, ["Apache-2.0", "MIT"]),
        ("plain.py", SAMPLE_CODE, []),
        *((f"texts/{name}.txt", text, [name]) for name, text in NOTICES.items()),
    ]
    result = scan_licenses(
        make_df(spark, [(1, "r", path, text) for path, text, _ in cases], FILES_SCHEMA)
    )
    assert dict(collect_rows(result.select("path", "licenses"))) == {
        path: licenses for path, _, licenses in cases
    }


def test_inheritance_matches_recursive_lookup_on_random_trees(spark):
    rng = random.Random(1)
    names = ["MIT", "ISC", "MPL-2.0"]
    directories = sorted(
        {
            (rng.choice("xy"), *rng.choices("abc", k=rng.randint(0, 5)))
            for _ in range(400)
        }
    )
    license_by_dir = {path: rng.choice(names) for path in rng.sample(directories, 30)}
    files = [
        (None, path[0], "/".join([*path[1:], "LICENSE"]), NOTICES[name])
        for path, name in license_by_dir.items()
    ]
    files += [
        (doc_id, path[0], "/".join([*path[1:], "file.c"]), SAMPLE_CODE)
        for doc_id, path in enumerate(directories)
    ]

    def find_nearest_license(path):
        return (
            path
            and (license_by_dir.get(path) or find_nearest_license(path[:-1]))
            or None
        )

    result = (
        scan_licenses(make_df(spark, files, FILES_SCHEMA))
        .dropna(subset="doc_id")
        .select("doc_id", "license")
    )
    assert dict(collect_rows(result)) == dict(
        enumerate(map(find_nearest_license, directories))
    )


def test_empty_input(spark):
    assert collect_rows(scan_licenses(make_df(spark, [], FILES_SCHEMA))) == []
