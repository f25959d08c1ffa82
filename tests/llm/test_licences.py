import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from kerbclock.llm.licence_templates import BUILT_IN_TEMPLATES, Template, read_templates
from kerbclock.llm.licences import scan_licences
from kerbclock.llm.queries import document_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    generate_prose,
)


def dice(left, right):
    a, b = (set(pairwise(re.findall(r"\w+", text.lower()))) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_notices_despite_case_wrapping_comments_and_copyright_lines(spark):
    mit_text = next(
        text for licence, text in BUILT_IN_TEMPLATES if text.startswith("Permission is")
    )
    commented = textwrap.indent(
        textwrap.fill(mit_text.replace("merge", "blend"), 50), " * "
    )
    cases = [
        (
            f"{generate_prose(1, 50)}\nRELEASED  under the MIT Licence!\n{generate_prose(2, 50)}",
            ["MIT"],
        ),
        (
            f"/*\n * Copyright (c) 2020 Made Up\n{commented}\n *\n */\n{generate_prose(3, 99)}",
            ["MIT"],
        ),
        (
            f"{generate_prose(4, 100_000)}\n// SPDX-License-Identifier: GPL-2.0",
            ["GPL-2.0"],
        ),
        (
            "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0",
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
        ),
        (
            "Copyright © 1999 Made Up Ltd. All rights reserved.",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        ("This work is licensed under the Imaginary License", []),
        ("A driving licence is released under the terms of the law.", []),
        (
            f"{generate_prose(5, 40)} Released under the MIT\nLicense. {generate_prose(6, 40)}",
            ["MIT"],
        ),
        ("Copyright 2020 Made Up. Released under the MIT License.", ["MIT"]),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    scanned = collect_by_id(
        scan_licences(make_documents(spark, [text for text, _ in cases]))
    )
    assert [scanned[n].licences for n in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert 0.9 < scanned[1].dice < 1
    assert (scanned[5].licence, scanned[5].dice, scanned[5].matches) == (None, None, [])


def test_distinguishes_restrictive_and_permissive_variants(spark):
    cc_notice = "This work is licensed under a Creative Commons Attribution{} License."
    cases = {
        cc_notice.format(" 4.0 International"): "CC-BY-4.0",
        cc_notice.format("-NoDerivatives 4.0 International"): "CC-BY-ND-4.0",
        cc_notice.format(
            "-NonCommercial-NoDerivatives 4.0 International"
        ): "CC-BY-NC-ND-4.0",
        cc_notice.format(
            "-NonCommercial-ShareAlike 4.0 International"
        ): "CC-BY-NC-SA-4.0",
        cc_notice.format("-NoDerivs 3.0 Unported"): "CC-BY-ND-3.0",
        "Released under CC BY-SA 3.0": "CC-BY-SA-3.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "/* SPDX-License-Identifier: LGPL-2.1-only */": "LGPL-2.1",
    }
    scanned = collect_by_id(scan_licences(make_documents(spark, cases)))
    assert [scanned[n].licences for n in range(len(cases))] == [
        [name] for name in cases.values()
    ]


def test_distinguishes_licence_files_that_differ_by_one_clause(spark):
    def make_licence_text(licence):
        text = max(
            (t.text for t in BUILT_IN_TEMPLATES if t.licence == licence), key=len
        )
        assert len(text.split()) > 80
        rendered = re.sub(r"(?i)the\s+copyright\s+holders?", "Made Up Ltd", text)
        return f"Copyright (c) 2011, Made Up Ltd\n\n{rendered}"

    names = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT", "Zlib"]
    scanned = collect_by_id(
        scan_licences(make_documents(spark, map(make_licence_text, names)))
    )
    assert [scanned[n].licences for n in range(len(names))] == [
        [name] for name in names
    ]


def test_detects_multi_paragraph_licence_at_any_position(spark):
    cases, filler = [], "\n".join(generate_prose(n, 9) for n in range(100))
    for name in ("BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        text = max((t.text for t in BUILT_IN_TEMPLATES if t.licence == name), key=len)
        commented = textwrap.indent(
            textwrap.fill(text, 40, break_long_words=False), "# "
        )
        layouts = [
            f"{text}\n\n{filler}",
            f"{filler}\n{commented}\n{filler}",
            f"{filler}\n{text}",
        ]
        cases += [(layout, name) for layout in layouts]
    scanned = collect_by_id(
        scan_licences(make_documents(spark, [text for text, _ in cases]))
    )
    for doc_id, (_, name) in enumerate(cases):
        assert [(match.licence, match.dice) for match in scanned[doc_id].matches] == [
            (name, 1.0)
        ]


def test_scan_matches_brute_force_over_all_line_windows(spark):
    templates = [
        Template(f"L{size}", generate_prose(size, size)) for size in (12, 25, 60)
    ]
    rng, texts = random.Random(0), []
    for seed in range(60):
        mutated = mutate_text(rng.choice(templates).text, seed, rng.randint(0, 4))
        unwrapped = f"{generate_prose(-1 - seed, 40)} {mutated} {generate_prose(seed - 999, 40)}".lower()
        texts.append(textwrap.fill(unwrapped, rng.choice([30, 60, 120])))
    scanned = collect_by_id(scan_licences(make_documents(spark, texts), templates))
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        windows = [
            " ".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        best_dice, licence = max(
            (dice(window, t.text), t.licence) for t in templates for window in windows
        )
        expected = (
            (licence, pytest.approx(best_dice)) if best_dice >= 0.85 else (None, None)
        )
        assert (scanned[doc_id].licence, scanned[doc_id].dice) == expected
    assert 10 < sum(row.licence is not None for row in scanned.values()) < 50


def test_detects_wrapped_notice_after_thousands_of_other_notices(spark):
    text = (
        "All rights reserved\n" * 5_000
        + f"released under the\nMIT license\n{generate_prose(1, 40)}"
    )
    licences = scan_licences(make_documents(spark, [text])).first().licences
    assert licences == ["LicenseRef-All-Rights-Reserved", "MIT"]


def test_size_pruning_matches_brute_force_over_all_templates(spark):
    templates = [
        Template(f"L{size}", generate_prose(size, size))
        for size in (6, 12, 25, 50, 100)
    ]
    rng, texts = random.Random(0), []
    for seed in range(200):
        words = mutate_text(rng.choice(templates).text, seed, rng.randint(0, 3)).split()
        prefix = words[: rng.randint(len(words) // 2, len(words))]
        texts.append(
            " ".join(
                [
                    *prefix,
                    *generate_prose(seed - 999, rng.choice([0, 2, 9, 40])).split(),
                ]
            )
        )
    scanned = collect_by_id(
        scan_licences(make_documents(spark, texts), templates, min_dice=0.7)
    )
    for doc_id, text in enumerate(texts):
        passages = [text, *re.split(r"\. (?=[A-Z])", text)]
        best_dice, licence = max(
            (dice(p, t.text), t.licence) for t in templates for p in passages
        )
        expected = (
            (licence, pytest.approx(best_dice)) if best_dice >= 0.7 else (None, None)
        )
        assert (scanned[doc_id].licence, scanned[doc_id].dice) == expected
    assert 30 < sum(row.licence is not None for row in scanned.values()) < 170


def test_threshold_is_inclusive_and_ties_break_alphabetically(spark, tmp_path):
    for name, text in {"Zed": "a b c d", "Abe": "a b c d", "Blank": ""}.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = make_documents(spark, ["a b c", "a b"])
    scanned = collect_by_id(scan_licences(docs, read_templates(tmp_path), min_dice=0.8))
    assert [(scanned[n].licence, scanned[n].dice) for n in (0, 1)] == [
        ("Abe", 0.8),
        (None, None),
    ]


def test_detects_passage_missing_longest_template_bigrams(spark):
    template = Template("L", "extraordinarily lengthy a b c d e")
    docs = make_documents(spark, ["first line\na b c d e\nlast line", "b c d e"])
    scanned = collect_by_id(scan_licences(docs, [template], min_dice=0.8))
    assert [(scanned[n].licence, scanned[n].dice) for n in (0, 1)] == [
        ("L", 0.8),
        (None, None),
    ]
    with pytest.raises(ValueError, match="min_dice"):
        scan_licences(docs, [template], min_dice=0)


def test_empty_template_list_returns_no_matches(spark):
    assert (
        scan_licences(make_documents(spark, ["All rights reserved."]), [])
        .first()
        .licences
        == []
    )


def test_query_detects_corpus_notices(spark, corpus_dir, corpus_texts):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    scanned = collect_by_id(document_licences(spark, corpus_dir))
    for doc_id, text in corpus_texts.items():
        expected = {notices[line] for line in text.split("\n") if line in notices}
        assert expected <= set(scanned[doc_id].licences)
        assert re.search("(?i)licen[sc]|reserved", text) or not scanned[doc_id].licences
    assert {row.licence for row in scanned.values()} == {None, *notices.values()}
