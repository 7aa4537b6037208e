"""Licence, benchmark, quality and toxicity operators on small made-up tables."""

import re

import numpy as np

from meridian.llm.decontaminate import contamination
from meridian.llm.licenses import PHRASES, TEMPLATES, license_labels, license_spans, words_of
from meridian.llm.quality import estimate_posteriors, quality_scores
from meridian.llm.toxicity import Restorer, toxicity_scores, trigram_costs, trigram_counts


def test_license_phrases_and_templates(documents, prose):
    cut = TEMPLATES["gpl-3"].replace("redistribute it", "hand it on")
    rows = [(1, None), (2, ""), (3, "Under the MIT-License, cc by nc by nc CC BY NC"), (4, prose(1, 50) + TEMPLATES["mit"]), (5, cut),
            (6, "under the mit"), (7, "license apache license version 2"), (8, prose(2, 500))]
    found = {r.doc_id: r for r in license_labels(license_spans(documents(rows))).collect()}
    for i, text in rows:
        words = words_of(text or "")
        places = [(at, label) for at in range(len(words)) for p, label in PHRASES.items() if words[at:at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert (found[i].first_word, found[i].last_word) == (min(starts, default=None), max(starts, default=None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))
    assert (found[4].labels, found[5].labels, found[8].labels) == ("mit", "gpl-3", "")
    assert found[5].score > 0.8 and found[8].score == 0


def test_contamination_matches_brute_force(spark, documents, prose):
    item = prose(1, 20)
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, item[20:] + " end"), (3, "Short one"), (4, None), (5, "..."), (None, "nameless item")],
                                      "item_id long, text string")
    rows = [(1, item.upper()), (2, prose(2, 400) + " " + item), (3, "a short  ONE, here"), (4, None), (5, ""), (6, prose(3, 60)),
            (7, " ".join(item.split()[:12])), (8, item + " " + item), (9, "short " * 30 + "one")]
    windows = {}
    for i, text in benchmark.collect():
        words = words_of(text or "")
        for at in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[at:at + 13]), set()).add(i)
    for block in (50_000, 3):
        found = {r.doc_id: r for r in contamination(documents(rows), benchmark, block_windows=block).collect()}
        for i, text in rows:
            words, hit, items = words_of(text or ""), set(), set()
            for window, ids in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        items |= {str(x) for x in ids if x is not None}
            assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(items)), i
            assert found[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_votes_recover_hidden_classes():
    chance = np.random.default_rng(4)
    truth = chance.random(20_000) < 0.2
    votes = np.stack([np.where(truth, chance.choice([0, 1, 2], 20_000, p=[0.2, 0.1, 0.7]), chance.choice([0, 1, 2], 20_000, p=[0.1, 0.899, 0.001]))
                      for _ in range(4)], axis=1)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    bad, _ = estimate_posteriors(patterns, counts.astype(float))
    assert ((bad[which.ravel()] > 0.5) == truth).mean() > 0.98


def test_quality_keeps_prose_and_drops_junk(documents, prose):
    good = [(i, ". ".join(prose(i * 10 + k, 9).capitalize() for k in range(8)).replace("0", "") + ".") for i in range(60)]
    junk = [(100 + i, " ".join(w + "###$$$" for w in prose(i, 60).split())) for i in range(15)]
    found = {r.doc_id: r.keep for r in quality_scores(documents(good + junk + [(900, None), (901, "")])).collect()}
    assert all(found[i] for i, _ in good) and not any(found[i] for i, _ in junk) and found[900] and found[901]
    assert quality_scores(documents([(1, "x")]).limit(0)).count() == 0


def test_toxicity_on_held_out_and_disguised_words(spark, documents, prose):
    # Made-up words stand for insults.
    rude = ["blorgh", "snarfel"]
    rows, labels = [], []
    for i in range(400):
        words = re.sub(r"\d", "", prose(i, 40)).split()
        if i % 5 == 0:
            for k in range(3, 40, 12):
                words[k] = rude[(i + k) % 2]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(900, None), (901, ""), (902, "the river bl0rgh garden")]
    hidden = ["river a b l o r g h garden", "river b.l.o.r.g.h, garden", "river s-n-a-r-f-e-l! garden", "river s_n_a_r_f_e_l garden",
              "river b*l*o*r*g*h garden", "river snarf" + "e" * 60 + "l garden", "a " * 19 + "s n a r f e l"]
    rows += list(enumerate(hidden, 910))
    found = {r.doc_id: r for r in toxicity_scores(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert all(found[i].predicted == toxic for i, toxic in labels)
    assert 0 < sum(r.held_out for r in found.values()) < 250
    assert (found[900].predicted, found[901].predicted, found[902].predicted) == (0, 0, 1)
    assert [found[i].predicted for i, _ in enumerate(hidden, 910)] == [1] * len(hidden)
    restorer = Restorer(trigram_costs(trigram_counts(documents(rows))))
    assert [restorer.word(w) for w in ("bl0rgh", "s n a r f e l", "snaaaarf3l", "r.i.v.e.r")] == ["blorgh", "snarfel", "snarfel", "river"]


def test_contamination_with_null_and_repeated_ids(spark, documents, prose):
    passage = prose(1, 13)
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    rows = [(None, passage), (None, prose(2, 20)), (1, f"x {passage} y"), (1, prose(3, 20)), (2, passage), (2, passage)]
    found = contamination(documents(rows), items).select("doc_id", "n_words", "n_hit", "contaminated").collect()
    expected = [(None, 13, 13, True), (None, 20, 0, False), (1, 15, 13, True), (1, 20, 0, False), (2, 13, 13, True), (2, 13, 13, True)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert contamination(documents(rows[:0]), items).collect() == []
    assert not contamination(documents(rows), items.limit(0)).where("contaminated").collect()
