"""Find licence notices in documents with a generalised suffix automaton.

The automaton holds every run of words that occurs in any template. Reading a document through it
gives, at each word, the longest run ending there that some template contains. Long runs that follow
one another in both the document and a template are chained into one covered span of that template.
Short phrases are templates too, but count only when they stand complete.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.text import LOWER, hash_spans, text_blocks, word_spans

#: Complete phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices as the licences ask authors to reproduce them.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd-3": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
    "gpl-3": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "cc-by-nc": """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
}

MIN_RUN = 5
MIN_SHARE = 0.5
MAX_GAP = 20
SPANS_TYPE = "array<struct<label:string,start:bigint,stop:bigint,share:double,phrase:boolean>>"


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))


class SuffixAutomaton:
    """All runs of all token sequences; each state keeps where its runs end in the sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, tokens in enumerate(sequences):
            last = 0
            for position, token in enumerate(tokens, 1):
                last = self._extend(last, token)
                self.ends[last].add((number, position))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, token: int, target: int) -> int:
        """The class of runs no longer than ``state`` plus ``token``, parted from ``target`` if that holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        short = self._state(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = short
        while state >= 0 and self.step[state].get(token) == target:
            self.step[state][token] = short
            state = self.link[state]
        return short

    def _extend(self, last: int, token: int) -> int:
        if token in self.step[last]:
            return self._split(last, token, self.step[last][token])
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and token not in self.step[last]:
            self.step[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token, self.step[last][token])
        return new

    def read(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """Matching statistics: per token the state and the length of the longest known run that ends there."""
        state = size = 0
        for token in tokens:
            while state and token not in self.step[state]:
                state = self.link[state]
                size = self.length[state]
            if token in self.step[state]:
                state, size = self.step[state][token], size + 1
            yield state, size


class LicenseScanner:
    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        names = [(label, False, words_of(text)) for label, text in templates.items()]
        names += [(label, True, words_of(text)) for text, label in phrases.items()]
        self.labels = [(label, complete, len(words)) for label, complete, words in names]
        ids = {w: i for i, w in enumerate(sorted({w for *_, words in names for w in words}))}
        sequences = [[ids[w] for w in words] for *_, words in names]
        self.automaton = SuffixAutomaton(sequences)
        flat = np.frombuffer("".join(ids).encode(), dtype=np.uint8)
        ends = np.cumsum([len(w.encode()) for w in ids])
        hashes = hash_spans(flat, np.concatenate([[0], ends[:-1]]), ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.known_pairs = np.unique([a * len(ids) + b for s in sequences for a, b in zip(s, s[1:])])
        self.words = len(ids)
        whole: dict[int, list[int]] = defaultdict(list)
        for number, (_, complete, _) in enumerate(self.labels):
            if complete:
                *_, (state, _) = self.automaton.read(sequences[number])
                whole[state].append(number)
        self.complete: list[list[int]] = [[]]
        for state in range(1, len(self.automaton.link)):
            at, found = state, []
            while at > 0:
                found += whole.get(at, [])
                at = self.automaton.link[at]
            self.complete.append(found)

    def candidate_runs(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray):
        """(row, first word, word ids) of the stretches in which every two neighbours also stand together in a template."""
        hashes = hash_spans(LOWER[data], starts, ends)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        word = np.where(self.hashes[place] == hashes, self.order[place], -1)
        pair = np.where((word[:-1] >= 0) & (word[1:] >= 0), word[:-1] * self.words + word[1:], -1)
        known = np.isin(pair, self.known_pairs)
        inner = first[1:-1]
        known[inner[(inner > 0) & (inner < len(word))] - 1] = False
        edge = np.diff(np.concatenate([[False], known, [False]]).astype(np.int8))
        begin, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        rows = np.searchsorted(first, begin, side="right") - 1
        for row, i, j in zip(rows.tolist(), begin.tolist(), stop.tolist()):
            yield row, i - int(first[row]), word[i:j + 1].tolist()

    def scan(self, runs: list[tuple[int, list[int]]]) -> list[dict]:
        """Spans of one document from its candidate runs, in order."""
        spans, pieces = [], defaultdict(list)
        for offset, tokens in runs:
            states = list(self.automaton.read(tokens))
            for i, (state, size) in enumerate(states):
                for number in self.complete[state]:
                    label, _, words = self.labels[number]
                    if size >= words:
                        spans.append({"label": label, "start": offset + i + 1 - words, "stop": offset + i + 1, "share": 1.0, "phrase": True})
                if size >= MIN_RUN and (i + 1 == len(states) or states[i + 1][1] <= size):
                    for number, end in self.automaton.ends[state]:
                        if not self.labels[number][1]:
                            pieces[number].append((offset + i + 1, end, size))
        for number, found in pieces.items():
            spans += self._chains(number, sorted(found))
        return sorted(spans, key=lambda s: (s["start"], s["stop"], s["label"]))

    def _chains(self, number: int, found: list[tuple[int, int, int]]) -> list[dict]:
        label, _, words = self.labels[number]
        spans, chain = [], None
        for stop, end, size in [*found, (1 << 62, 0, 0)]:
            if chain and stop - size - chain["stop"] <= MAX_GAP and end > chain["end"] and stop > chain["stop"]:
                chain["covered"] += min(size, end - chain["end"], stop - chain["stop"])
                chain |= {"stop": stop, "end": end}
                continue
            if chain and stop == chain["stop"]:  # the same words elsewhere in the template
                continue
            if chain and chain["covered"] >= MIN_SHARE * words:
                spans.append({"label": label, "start": chain["start"], "stop": chain["stop"],
                              "share": chain["covered"] / words, "phrase": False})
            chain = {"start": stop - size, "stop": stop, "end": end, "covered": size}
        return spans


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """One row per document: its id, n_words and ``spans`` (label, start, stop, share, phrase), in words from 0.

    ``share`` is the part of the template that the span covers; phrases are always whole, and every
    place where one stands is listed. Null and empty texts have no words and no spans; an empty table
    gives an empty result; other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, phrases)
        for batch in batches:
            words = np.zeros(batch.num_rows, dtype=np.int64)
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            for block in text_blocks(batch.column(1)):
                starts, ends, first = word_spans(block.data, block.offsets)
                words[block.first:block.stop] = np.diff(first)
                runs = defaultdict(list)
                for row, offset, tokens in scanner.candidate_runs(block.data, starts, ends, first) if len(starts) > 1 else ():
                    runs[row].append((offset, tokens))
                for row, found in runs.items():
                    spans[block.first + row] = scanner.scan(found)
            kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()),
                                       ("share", pa.float64()), ("phrase", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(spans, type=kind)], ["id", "n_words", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_words long, spans {SPANS_TYPE}").withColumnRenamed("id", id_col))


def license_labels(spans: DataFrame) -> DataFrame:
    """The spans of ``license_spans`` as labels, with the places and labels of whole phrases apart."""
    phrases = F.filter("spans", lambda s: s["phrase"])

    def names(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda s: s["label"]))), ",")

    return spans.withColumn("phrases", phrases).select(
        *[c for c in spans.columns if c != "spans"], F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.transform("phrases", lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda s: s["start"])).alias("last_word"),
        names(F.col("phrases")).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
