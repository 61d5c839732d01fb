import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from claimforge.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from claimforge.llm.licenses import scan_licenses
from claimforge.session import create_small_df
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan

# The files and copyright holders are fictional.
MIT_FILE = f"MIT License\n\nCopyright (c) 2020 Jo Example\n\n{LICENSE_TEXTS['MIT']}\n"
GPL_LINE = "This work is licensed under the GNU General Public License, version 3."
GPL_HEADER = """Copyright (C) 2020 Jo Example

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""
RESULT_COLUMNS = ["repo", "path", "license", "origin", "license_path"]


def files(spark, rows):
    return create_small_df(
        spark, rows, "repo string, path string, text string"
    ).repartition(3)


def commented(text: str) -> str:
    return "\n".join(f"# {line}" for line in text.split("\n"))


def nearest_by_dense_cosine(passage: str) -> tuple[float, str]:
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter([*words, *pairwise(words)])

    doc_freqs = Counter(
        term for _, term in {(n, t) for n, text in TEMPLATES for t in count_terms(text)}
    )
    n_licenses = len(dict(TEMPLATES))

    def compute_normalized_tfidf(text: str) -> dict:
        weights = {
            term: (1 + math.log(count))
            * math.log(1 + n_licenses / max(1, doc_freqs[term]))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query_vector = compute_normalized_tfidf(passage)
    return max(
        (
            sum(
                weight * query_vector.get(term, 0)
                for term, weight in compute_normalized_tfidf(text).items()
            ),
            name,
        )
        for name, text in TEMPLATES
    )


def test_sparse_cosine_matches_dense_reference(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "It is released under the GNU General Public License version 2": "GPL-2.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    results = collect_by_id(
        scan_licenses(files(spark, [("r", text, text) for text in notices])), "path"
    )
    for text, expected in notices.items():
        cosine, nearest = nearest_by_dense_cosine(text)
        assert results[text]["license"] == nearest == expected
        assert results[text]["cosine"] == pytest.approx(cosine)


def test_detects_every_standard_header_in_source_files(spark):
    copyright_notice = "Copyright 2020 Jo Example\nAll rights reserved.\n"
    rows = [
        (
            "r",
            f"{name}.py",
            f"{commented(copyright_notice + license_text)}\n\nimport os\n{generate_text(1, 500)}",
        )
        for name, license_text in LICENSE_TEXTS.items()
    ]
    result_df = scan_licenses(files(spark, rows)).select("path", "license", "origin")
    assert_same_rows(
        result_df, [(f"{name}.py", name, "header") for name in LICENSE_TEXTS]
    )


def test_detects_multi_paragraph_headers_across_comment_styles(spark):
    def format_bsd_header(name: str) -> str:
        clauses = re.split(r"\s(?=\d\. )|\n\n", LICENSE_TEXTS[name])
        copyright_notice = "Copyright (c) 2020 Jo Example\nAll rights reserved."
        return "\n\n".join([copyright_notice, *map(textwrap.fill, clauses)])

    headers = {
        "AGPL-3.0": GPL_HEADER.replace("GNU General", "GNU Affero General"),
        "BSD-2-Clause": format_bsd_header("BSD-2-Clause"),
        "BSD-3-Clause": format_bsd_header("BSD-3-Clause"),
        "GPL-2.0": GPL_HEADER.replace("version 3", "version 2"),
        "GPL-3.0": GPL_HEADER,
        "LGPL-3.0": GPL_HEADER.replace("GNU General", "GNU Lesser General"),
    }
    formatters = [
        commented,
        lambda text: commented(text).replace("#", "//").replace("\n", "\r\n"),
        lambda text: f"/*\n{commented(text).replace('#', ' *')}\n */",
        lambda text: f"<!--\n{text}\n-->",
        lambda text: f'"""{text}"""',
        lambda text: f"\n{textwrap.indent(text, '# ')}\n",
        lambda text: f"\n{text}\n",
    ]
    rows = [
        (
            name,
            f"{i}.src",
            f"{generate_text(1, 500)}\n{formatter(header)}\n{generate_text(2, 500)}",
        )
        for name, header in headers.items()
        for i, formatter in enumerate(formatters)
    ]
    rows.append(
        ("GPL-3.0", "long.py", commented("a remark\n" * 20_000 + f"\n{GPL_HEADER}"))
    )
    result_df = scan_licenses(files(spark, rows)).select(
        "repo", "path", "license", "origin"
    )
    assert_same_rows(
        result_df, [(name, path, name, "header") for name, path, _ in rows]
    )


def test_detects_every_template_in_plain_text_files(spark):
    notices = [*TEMPLATES, ("CC-BY-SA-4.0", "Available under CC BY-SA 4.0.")]
    rows = [
        (
            "r",
            f"{i}.txt",
            f"{generate_text(1, 30)}\n\n{' '.join(text.split())}\n\n{generate_text(2, 30)}",
        )
        for i, (_, text) in enumerate(notices)
    ]
    result_df = scan_licenses(files(spark, [*rows, ("r", "LICENSE", MIT_FILE)]))
    expected = [(f"{i}.txt", name) for i, (name, _) in enumerate(notices)]
    assert_same_rows(
        result_df.where("origin = 'header'").select("path", "license"), expected
    )


@pytest.mark.parametrize("min_cosine", [0.3, 0.6, 1.0])
def test_finds_all_matches_for_custom_templates(spark, min_cosine):
    words = "do as you wish with it but blame nobody afterwards".split()
    passages = [
        words[start:stop] for stop in range(len(words) + 1) for start in range(stop)
    ]
    # Terms have equal weight, so cosine similarity is sqrt(fraction of template terms in the passage).
    cosines = {
        " ".join(p): math.sqrt((2 * len(p) - 1) / (2 * len(words) - 1))
        for p in passages
    }
    files_df = files(spark, [("r", text, text) for text in cosines])
    result_df = scan_licenses(
        files_df, templates=[("Own", " ".join(words))], min_cosine=min_cosine
    )
    expected = [(text,) for text, cosine in cosines.items() if cosine >= min_cosine]
    assert_same_rows(result_df.where("license = 'Own'").select("path"), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_files_inherit_from_nearest_license_file(spark):
    expected = {
        ("a", "LICENSE", MIT_FILE): ("MIT", "license_file", "LICENSE"),
        ("a", "src/deep/x.py", "pass"): ("MIT", "inherited", "LICENSE"),
        ("a", "src/license.py", "my driving licence expired"): (
            "MIT",
            "inherited",
            "LICENSE",
        ),
        ("a", "own.py", f"{generate_text(1, 200_000)}\n{GPL_LINE}"): (
            "GPL-3.0",
            "header",
            "own.py",
        ),
        ("a", "lib/COPYING", GPL_LINE): ("GPL-3.0", "license_file", "lib/COPYING"),
        ("a", "./lib//sub/y.c", None): ("GPL-3.0", "inherited", "lib/COPYING"),
        ("a", "library/z.c", ""): ("MIT", "inherited", "LICENSE"),
        ("a", "own/LICENSE.md", "Ask us."): (
            "NOASSERTION",
            "license_file",
            "own/LICENSE.md",
        ),
        ("a", "own/secret.c", "x"): ("NOASSERTION", "inherited", "own/LICENSE.md"),
        ("a", None, None): ("MIT", "inherited", "LICENSE"),
        ("b", "lib/other.c", "x"): (None, None, None),
        (None, "licence.txt", None): ("NOASSERTION", "license_file", "licence.txt"),
        (None, "LICENSE-A", GPL_LINE): ("GPL-3.0", "license_file", "LICENSE-A"),
        (None, "LICENSE-B", GPL_LINE): ("GPL-3.0", "license_file", "LICENSE-B"),
        (None, "tied.c", "x"): ("GPL-3.0", "inherited", "LICENSE-B"),
    }
    rows = [*expected, *list(expected)[:2]]
    result_df = scan_licenses(with_conflicting_columns(files(spark, rows))).select(
        *RESULT_COLUMNS
    )
    assert_same_rows(result_df, [(*row[:2], *expected[row]) for row in rows])
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
