"""Toxicity, languages and licence notices on texts made up for these tests."""

import random

from synclane.llm import language, licenses, toxicity

EXTRA = "doc_id bigint, text string, lang string, score double"


def sentence(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


def test_toxic_words_decide_whatever_the_length(spark):
    rng, plain = random.Random(1), ["ka", "lo", "mi", "ter", "an"]
    rows, labels = [], []
    for i in range(400):
        words = sentence(rng, plain, rng.choice([5, 60, 400])).split()
        if i % 4 == 0:  # an invented insult
            words.insert(rng.randrange(len(words)), rng.choice(["Zorgwit", "blufhead"]))
        rows.append((i, " ".join(words), None, 1.0))
        labels.append((i, int(i % 4 == 0)))
    rows += [(1000, None, None, None), (1001, "", None, None), (None, "blufhead", None, None), (1, rows[1][1], None, None)]
    docs = spark.createDataFrame(rows, EXTRA).coalesce(2)
    marks = spark.createDataFrame([x for x in labels if x[0] < 250] + [(None, 1), (3, None)], "doc_id bigint, toxic int").coalesce(1)
    got = toxicity.score(docs, toxicity.train(docs, marks)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r.score for r in got}
    held_out = [i for i in range(250, 400)]
    assert sum((by_id[i] >= 0.7) == (i % 4 == 0) for i in held_out) >= 0.97 * len(held_out)
    assert by_id[1000] == by_id[1001] < 0.7 <= by_id[None]
    nothing = toxicity.train(docs, marks.limit(0))
    assert {round(r.score, 6) for r in toxicity.score(docs, nothing).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), nothing).count() == 0


def test_languages_and_mixtures(spark):
    rng = random.Random(2)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["eau", "que", "éti"]}
    rows = [(i, sentence(rng, sounds[k], 40), k, 0.0) for i in range(120) for k in [list(sounds)[i % 3]]]
    docs = spark.createDataFrame(rows, EXTRA).coalesce(2)
    model = language.train(docs)
    tests = [(0, sentence(rng, sounds["bb"], 12), None), (1, sentence(rng, sounds["cc"], 60) + " " + sentence(rng, sounds["aa"], 30), None),
             (2, None, "aa"), (3, " 12 !? ", None), (4, "", None), (None, "kalomi lo ka", None)]
    df = spark.createDataFrame(tests, "doc_id bigint, text string, lang string").coalesce(1)
    got = {r.doc_id: r for r in language.identify(df, model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {0: "bb", 1: "cc", 2: "und", 3: "und", 4: "und", None: "aa"}
    assert got[1].n_languages == 2 and abs(got[1].score - 2 / 3) < 0.05
    assert got[0].n_languages == 1 and got[0].score > 0.99 and got[3].score == 0
    assert {r.lang_pred for r in language.identify(df, language.train(docs.limit(0))).collect()} == {"und"}


def test_matching_statistics_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(60):
        known = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 14))] for _ in range(3)]
        text = [rng.choice([b"a", b"b", b"c", b"x"]) for _ in range(40)]
        automaton = licenses.Automaton(known)
        got = {end: (run, set(automaton.places[state])) for end, run, state in automaton.statistics(text)}
        for end in range(1, 41):
            def holders(n, end=end):
                return {k for k, s in enumerate(known) if any(s[i:i + n] == text[end - n:end] for i in range(len(s) - n + 1))}
            longest = max((n for n in range(1, end + 1) if holders(n)), default=0)
            assert got.get(end, (0, set())) == (longest, holders(longest) if longest else set())


def test_notices_whole_edited_and_absent(spark):
    mit = dict(licenses.TEMPLATES[:5])["mit"]
    texts = ["x. Under the MIT\nLicense; under the mit license", mit.replace("without limitation", "with no limits").replace("the following", "these"),
             "CC-BY NC and Apache License (Version 2)", "the license of the house is for use by any person", None, "", "word " * 5000 + "cc by nc"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: r for r in licenses.scan_licenses(df).collect()}
    assert [got[i].n_base for i in range(7)] == [2, 0, 2, 0, 0, 0, 1]
    assert (got[0].first_word, got[0].last_word, got[1].first_word, got[6].first_word) == (1, 5, None, 5000)
    assert [got[i].labels for i in range(7)] == ["mit", "mit", "apache-2,cc-by-nc", "", "", "", "cc-by-nc"]
    assert got[2].base_labels == "apache-2,cc-by-nc" and got[1].base_labels == "" and 0.7 <= got[1].score < 1
    assert licenses.scan_licenses(df.limit(0)).count() == 0


def test_whole_notices_after_words_of_the_same_wording():
    scanner, wording = licenses.Scanner(), dict(licenses.TEMPLATES[:5])
    for label, before in [("mit", "of the software"), ("mit", "the software is furnished"), ("gpl-3", "the GNU General Public License")]:
        _, spans = scanner.scan(licenses.notice_words(f"{before} {wording[label]}"))
        assert spans == {label: 1.0}
    # "above copyright notice, this list of conditions and the following disclaimer" stands twice in this wording.
    edited = wording["bsd-3"].replace("reproduce the", "show this").replace("disclaimer in", "disclaimer within")
    _, spans = scanner.scan(licenses.notice_words(edited))
    assert spans["bsd-3"] > 0.9


def test_sibling_licences_are_told_apart():
    scanner = licenses.Scanner()
    for label, text in licenses.TEMPLATES:
        assert scanner.scan(licenses.notice_words(text))[1] == {label: 1.0}
    gpl = dict(licenses.TEMPLATES[:5])["gpl-3"]
    lines = {
        gpl.replace("version 3", "version 2"): {"gpl-2"},
        gpl.replace("version 3", "version 2 or version 3"): {"gpl-2", "gpl-3"},
        gpl.replace("This program", "Our tool").replace("at your option", "if you like"): {"gpl-3"},
        "Licensed under the GNU General Public License, version 2": {"gpl-2"},
        "Licensed under the terms of the GNU General Public License": {"gpl"},
        "Licensed under the Apache License, Version 1.1": {"apache-1.1"},
        "Licensed under the Apache License, Version 2": {"apache-2"},
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": {"cc-by-sa"},
        "licensed under a Creative Commons Attribution 3.0 International License": {"cc-by"},
        "a book on the GNU General Public License": set(),
    }
    for text, labels in lines.items():
        assert set(scanner.scan(licenses.notice_words(text))[1]) == labels, text


def test_shares_of_four_languages(spark):
    rng = random.Random(7)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["eau", "que", "éti"], "dd": ["owy", "prz", "szcz"]}
    docs = spark.createDataFrame([(i, sentence(rng, sounds[k], 40), k, 0.0) for i in range(120) for k in [list(sounds)[i % 4]]], EXTRA)
    parts = dict(zip(sounds, [40, 30, 20, 10]))
    text = " ".join(sentence(rng, sounds[k], n) for k, n in parts.items())
    bare = ["½ ¾", "12²", "①", "7 _!", " \n"]
    df = spark.createDataFrame([(1, text), (2, None), *enumerate(bare, 3)], "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: r for r in language.identify(df, language.train(docs)).collect()}
    assert got[1].n_languages == 4 and got[1].lang_pred == "aa" and got[2].shares == {}
    assert {(r.lang_pred, r.score) for i, r in got.items() if i > 1} == {("und", 0.0)}
    assert all(abs(got[1].shares[k] - n / 100) < 0.03 for k, n in parts.items())
