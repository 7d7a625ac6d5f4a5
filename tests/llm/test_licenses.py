"""Tests for license detection in documents that contain several related license notices."""

import random

from tests.compare import assert_same_rows
from tests.llm import corpora
from tillwise.llm.license_templates import TEMPLATES
from tillwise.llm.licenses import scan_licenses

LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def test_detects_each_license_when_notices_share_wording(spark):
    rng = random.Random(14)
    license_combinations = [
        ("BSD-3-Clause", "BSD-2-Clause"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        ("BSD-3-Clause", "BSD-3-Clause"),
        ("BSD-3-Clause", "BSD-2-Clause", "BSD-3-Clause"),
        ("GPL-3.0", "LGPL-2.1", "GPL-2.0"),
    ]
    texts, expected = [], []
    for names in license_combinations:
        for gap in (0, 3, 40, 100, 170, 1000):
            text, offsets = "", {}
            for name in names:
                text += f" {corpora.random_text(rng, gap)} "
                offsets.setdefault(name, len(corpora.letters_of(text)))
                text += LONGEST_TEMPLATES[name]
            expected += [
                (len(texts), name, 1.0, offset) for name, offset in offsets.items()
            ]
            texts.append(text)
    assert_same_rows(scan_licenses(corpora.documents(spark, texts)), expected)


def test_detects_interrupted_notice_without_matching_across_notices(spark):
    words = corpora.letters_of(LONGEST_TEMPLATES["BSD-2-Clause"])
    interrupted = [
        *words[:10],
        *corpora.random_text(random.Random(15), 25).split(),
        *words[10:20],
    ]
    interrupted += [*corpora.random_text(random.Random(16), 25).split(), *words[20:]]
    template_shingles = corpora.shingle_set(words, 3)
    containment = len(template_shingles & corpora.shingle_set(interrupted, 3)) / len(
        template_shingles
    )
    texts = [
        " ".join([LONGEST_TEMPLATES["BSD-3-Clause"], *interrupted]),
        "GNU General Public License, version 2, or Lesser General Public License, version 3",
    ]
    expected = [
        (0, "BSD-3-Clause", 1.0, 0),
        (
            0,
            "BSD-2-Clause",
            containment,
            len(corpora.letters_of(LONGEST_TEMPLATES["BSD-3-Clause"])),
        ),
        (1, "GPL-2.0", 1.0, 0),
        (1, "LGPL-3.0", 1.0, 7),
    ]
    assert_same_rows(scan_licenses(corpora.documents(spark, texts)), expected)
