"""Tests for license detection. The sample files and author names are synthetic."""

from collections import Counter
from itertools import pairwise
from math import hypot, log
from random import Random
from textwrap import fill

import pytest

from stocklens.llm.columns import literal_table
from stocklens.llm.license_templates import (
    LICENSE_PARAGRAPHS,
    PROPRIETARY,
    build_standard_templates,
    load_standard_texts,
)
from stocklens.llm.licenses import UNRECOGNISED, scan_licenses
from stocklens.llm.template_matching import match_passages
from tests.helpers import assert_rows_equal, get_executed_plan, settings
from tests.llm.corpus import get_shuffle_inputs

MIT_FILE = """Copyright (c) 2020 Example Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.
"""
LGPL_HEADER = """/*
 * Copyright 2011 Example Author. All rights reserved.
 *
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */
int main(void) { return 0; }
"""
NON_LICENSE_TEXT = "Nothing in this sentence is of any legal interest. " * 200


def scan(spark, files: list[tuple], **options):
    return scan_licenses(
        spark.createDataFrame(files, "path string, text string"), **options
    )


def test_detects_notices_anywhere_in_text(spark):
    cases = {
        MIT_FILE: "MIT",
        MIT_FILE.replace("\n", "\r\n"): "MIT",
        LGPL_HEADER: "LGPL-2.1",
        "# SPDX-License-Identifier: BSD-3-Clause\nimport os": "BSD-3-Clause",
        f"{NON_LICENSE_TEXT}\nLicensed under the Apache License, Version 2.0.": "Apache-2.0",
        f"{NON_LICENSE_TEXT}Licensed under CC BY-NC 4.0. {NON_LICENSE_TEXT}": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "RELEASED UNDER THE GPLv2 LICENCE": "GPL-2.0",
        "All rights reserved.\nReleased under the MIT License.": "MIT",
        "Copyright 2020 Example Ltd. All rights reserved.": PROPRIETARY,
        "She lost her driving license under the bridge at MIT last spring.": None,
        "They asked for permission to speak about human rights.": None,
    }
    result_df = scan(spark, [(f"{i}.txt", text) for i, text in enumerate(cases)])
    assert {row.text: row.license for row in result_df.collect()} == cases


def test_detects_every_template_in_source_files(spark):
    templates = {
        f"{i}.c": template for i, template in enumerate(build_standard_templates())
    }
    files = [(path, f"// {text}\nint x;") for path, (_, text) in templates.items()]
    result_df = scan(spark, [("LICENSE", MIT_FILE), *files]).where("path != 'LICENSE'")
    expected = [(path, name, "declared") for path, (name, _) in templates.items()]
    assert_rows_equal(result_df.select("path", "license", "origin"), expected)


def test_custom_templates_match_without_license_keywords(spark):
    templates = [
        ("Closed", "Proprietary and confidential"),
        ("Internal", "Vertraulich"),
    ]
    result_df = scan(
        spark,
        [(name, f"{NON_LICENSE_TEXT}\n# {t}") for name, t in templates],
        templates=templates,
    )
    assert_rows_equal(
        result_df.select("path", "license"), [(name, name) for name, _ in templates]
    )


@pytest.mark.parametrize("min_similarity", [0.3, 0.65])
def test_scan_matches_exhaustive_passage_scoring(spark, min_similarity):
    rng, texts = Random(0), set()
    for _, template in build_standard_templates() * 3:
        words = [word for word in template.lower().split() if rng.random() < 0.7]
        texts.add(
            " ".join([*words, "licensing", *rng.choices("abcxyz", k=rng.randrange(9))])
        )
    scored_rows = match_passages(
        spark.createDataFrame(zip(texts, texts), "passage string, text string"),
        literal_table(spark, build_standard_templates(), "license", "text"),
        min_similarity,
    ).collect()
    result_df = scan(
        spark, [("a.c", text) for text in texts], min_similarity=min_similarity
    )
    assert 100 < len(scored_rows) < len(texts)
    assert_rows_equal(
        result_df.dropna().select("text", "license", "similarity"),
        [r[:3] for r in scored_rows],
    )


def test_single_word_in_prose_is_not_a_license_notice(spark):
    cases = [
        ("a.txt", "Wir gehen aus. Mit Freunden.", None),
        ("b.txt", "KOMM!! MIT!!", None),
        ("c.txt", "Unlicense", "Unlicense"),
        ("d.txt", "under MIT", "MIT"),
        ("lib/LICENSE", "MIT", "MIT"),
    ]
    assert_rows_equal(
        scan(spark, [case[:2] for case in cases]).select("path", "text", "license"),
        cases,
    )


def test_files_inherit_from_nearest_license_file(spark):
    apache_text = "Apache License\nVersion 2.0"
    top_path = "app/LICENSE"
    nested_path = "app/lib/COPYING.txt"
    cases = [
        (top_path, MIT_FILE, "MIT", "declared", top_path),
        ("app/main.c", "code", "MIT", "inherited", top_path),
        ("./app//a/b/c/deep.c", None, "MIT", "inherited", top_path),
        ("app/a/own.c", LGPL_HEADER, "LGPL-2.1", "declared", "app/a/own.c"),
        ("app/a/own.c", "another version", "MIT", "inherited", top_path),
        ("app/a/license.py", "", "MIT", "inherited", top_path),
        (nested_path, apache_text, "Apache-2.0", "declared", nested_path),
        ("app/lib/LICENSE", apache_text, "Apache-2.0", "declared", "app/lib/LICENSE"),
        ("app/lib/x/util.c", "code", "Apache-2.0", "inherited", nested_path),
        ("app/library/util.c", "code", "MIT", "inherited", top_path),
        (
            "app/own/LICENSE",
            "Ask us first.",
            UNRECOGNISED,
            "declared",
            "app/own/LICENSE",
        ),
        ("app/own/x.c", "code", UNRECOGNISED, "inherited", "app/own/LICENSE"),
        ("apple/main.c", "code", None, None, None),
        ("main.c", "code", None, None, None),
        (None, "code", None, None, None),
        (None, MIT_FILE, "MIT", "declared", None),
    ]
    assert_rows_equal(
        scan(spark, [case[:2] for case in cases]).drop("similarity", "licenses"), cases
    )


def test_lists_all_licenses_of_file_or_directory(spark):
    cases = [
        (
            "both.c",
            "// License: MIT\n// Released under the GPL-3.0",
            ["GPL-3.0", "MIT"],
        ),
        ("versions.c", "License: GPL-2.0\n\nLicense: GPL-3.0", ["GPL-2.0", "GPL-3.0"]),
        ("header.c", LGPL_HEADER, ["LGPL-2.1", PROPRIETARY]),
        ("dual/LICENSE-MIT", MIT_FILE, ["MIT"]),
        ("dual/LICENSE-APACHE", "Apache License\nVersion 2.0", ["Apache-2.0"]),
        ("dual/src/main.c", "code", ["Apache-2.0", "MIT"]),
        ("plain.c", "code", None),
    ]
    for width in (50, 72, 100):
        cases += [
            (f"{name}-{width}.c", fill(t, width), [name])
            for name, t in LICENSE_PARAGRAPHS.items()
        ]
    rows = scan(spark, [case[:2] for case in cases]).collect()
    assert {row.path: row.licenses for row in rows} == {
        path: names for path, _, names in cases
    }


def test_full_text_match_ignores_other_licenses_it_mentions(spark):
    def customize_copyright(text: str) -> str:
        text = text.replace("copyright holder", "University").replace(
            "COPYRIGHT HOLDER", "REGENT"
        )
        return f"Copyright (c) 1999 Example Authors.\nAll rights reserved.\n\n{text}"

    texts = [
        (name, transform(text))
        for name, text in load_standard_texts()
        for transform in (str, customize_copyright)
    ]
    result_df = scan(
        spark, [(f"{i}/LICENSE", text) for i, (_, text) in enumerate(texts)]
    )
    expected = [(f"{i}/LICENSE", name, [name]) for i, (name, _) in enumerate(texts)]
    assert_rows_equal(result_df.select("path", "license", "licenses"), expected)


def test_unknown_full_text_is_not_matched_to_similar_license(spark):
    unknown = {
        "MPL-1.1",
        "Artistic-1.0-Perl",
        "GFDL-1.2",
        "GFDL-1.3",
        "LGPL-2.0",
        "GPL-1.0",
    }
    files = [
        (f"{name}/LICENSE", text)
        for name, text in load_standard_texts()
        if name in unknown
    ]
    result_df = scan(
        spark,
        files,
        texts=[pair for pair in load_standard_texts() if pair[0] not in unknown],
    )
    assert_rows_equal(
        result_df.select("path", "license"), [(path, UNRECOGNISED) for path, _ in files]
    )


def test_unknown_and_compound_spdx_tags_are_reported_verbatim(spark):
    tags = {
        "SSPL-1.0": ["SSPL-1.0"],
        "MIT-0": ["MIT-0"],
        "MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "(GPL-2.0+ WITH Linux-syscall-note) AND ISC": ["GPL-2.0+", "ISC"],
    }
    files = [("a.html", f"<!-- SPDX-License-Identifier: {tag}-->\n<p>") for tag in tags]
    result_df = scan(spark, [("LICENSE", MIT_FILE), *files]).where("path = 'a.html'")
    assert_rows_equal(result_df.select("license", "licenses"), tags.items())


def test_inherits_only_from_recognized_license_filenames(spark):
    license_filenames = [
        "LICENSE.MIT",
        "MIT-LICENSE",
        "LICENSE-2.0.txt",
        "COPYING3",
        "COPYING.LESSER.md",
    ]
    other_filenames = [
        "license.py",
        "check_license.go",
        "license-2.py",
        "licensed",
        "LICENSE/notes.txt",
    ]
    names = [*license_filenames, *other_filenames]
    files = [(f"{i}/{name}", MIT_FILE) for i, name in enumerate(names)]
    result_df = scan(
        spark, files + [(f"{i}/main.c", str(i)) for i in range(len(names))]
    )
    inherited_rows = result_df.where("origin = 'inherited'").collect()
    assert {names[int(row.text)] for row in inherited_rows} == set(license_filenames)


def test_root_license_applies_to_all_non_null_paths(spark):
    result_df = scan(spark, [("LICENSE.md", MIT_FILE), ("a/b", ""), (None, "")])
    expected = [("LICENSE.md", "MIT"), ("a/b", "MIT"), (None, None)]
    assert_rows_equal(result_df.select("path", "license"), expected)


def test_similarity_is_the_cosine_of_tf_idf_vectors(spark):
    templates = {
        "A": "use it as you like",
        "B": "do not use it",
        "C": "you you may share",
    }
    passages = ["use it use it as others like", "do not share it", "you may not"]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_normalized_tf_idf(text: str) -> Counter:
        doc_frequencies = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        counts = count_terms(text).items()
        weights = {
            t: (1 + log(n)) * (1 + log(3 / doc_frequencies.get(t, 3)))
            for t, n in counts
        }
        return Counter(
            {t: weight / hypot(*weights.values()) for t, weight in weights.items()}
        )

    def cosine_similarity(a: str, b: str) -> float:
        return sum(
            weight * compute_normalized_tf_idf(b)[term]
            for term, weight in compute_normalized_tf_idf(a).items()
        )

    matches = match_passages(
        literal_table(spark, zip(passages, passages), "passage", "text"),
        literal_table(spark, templates.items(), "license", "text"),
        min_similarity=0.0,
    ).collect()
    assert len(matches) == len(passages)
    for row in matches:
        similarity, name = max(
            (cosine_similarity(row.passage, t), name) for name, t in templates.items()
        )
        assert (row.license, row.similarity) == (name, pytest.approx(similarity))


def test_plan_has_no_python_udfs_rdd_scans_or_nested_loop_joins(spark):
    files_df = literal_table(spark, [("LICENSE", MIT_FILE)], "path", "text")
    plan = get_executed_plan(scan_licenses(files_df))
    assert not any(
        node in plan for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )


def test_dropped_text_column_is_pruned_before_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_inputs = get_shuffle_inputs(
            scan(spark, [("LICENSE", MIT_FILE)]).drop("text")
        )
    assert "aside:path" in shuffle_inputs and "text" not in shuffle_inputs
