"""License phrases and notices against a plain search over words."""

import random
import re

from odd_documents import documents, odd_texts, sentence
from sluice.llm.licenses import PHRASES, scan_licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected(text):
    words, places = WORD.findall(lower(text)), []
    for phrase, label in PHRASES.items():
        size = len(phrase.split())
        places += [(i, label) for i in range(len(words)) if words[i:i + size] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_are_all_found(spark):
    rng = random.Random(1)
    phrases = ["CC-BY", "cc by cc by", "all rights", "All Rights\nReserved.", "General Public License", "general public general public license", "rights reserved"]
    texts = odd_texts() + [" ".join(rng.choice([sentence(rng, 3), *phrases]) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += ["all rights reserved " * 5000]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts, 1):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text and text[:200]
        assert 0 <= r.score <= 1
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_notices_bear_a_changed_word(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = ["x Licensed under the Apache License, Version 2.0. y", grant, grant.replace("a copy", "one more copy"), "licensed under the river",
             "Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0"]
    labels = [r.labels for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert labels == ["apache-2.0", "mit", "mit", "", "cc-by,cc-by-4.0", "cc-by,cc-by-nc-4.0"]


def test_short_notices_bear_other_words_but_not_in_the_name(spark):
    texts = {
        "Licensed under the terms of the MIT License": "mit", "Available under the MIT license.": "mit",
        "licensed under the terms of the GNU General Public License version 3": "gpl,gpl-3.0",
        "Licensed under Apache License, Version 2.0": "apache-2.0", "This work is licensed under the license CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "Licensed under the Apache License, Version 1.0": "", "licensed under the GNU General Public License, any version 3": "gpl",
        "We compared the MIT License with others": "", "licensed under the MIT or another license": "",
    }
    found = scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(texts.values())


def test_no_documents(spark):
    assert scan_licenses(documents(spark, ["x"]).limit(0)).count() == 0
