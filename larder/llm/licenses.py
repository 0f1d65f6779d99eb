"""Scanning texts for licence notices with a generalised suffix automaton.

The automaton holds every run of words of the licence templates. A text streams
through it word by word; after each word the automaton knows the longest run of
template words that ends there (the text's matching statistics). Long matches
of one template that follow each other closely are chained, and the template's
label applies where the chain covers enough of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.blocks import WORD_CHARACTER, SequenceHash, Words, text_blocks
from larder.llm.tables import prepare_python

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices, with the label that a text gets when it has most of one.
TEMPLATES = [
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc-nd-4.0", "licensed under CC BY-NC-ND 4.0"),
    ("cc0", "dedicated to the public domain under CC0 1.0"),
]

#: Matches of at least this many words are chained over gaps of at most ``MAX_GAP`` words.
MIN_MATCH, MAX_GAP = 2, 4
#: Share of a template's words that a chain must cover.
MIN_COVER = 0.8

_PAIRS = SequenceHash(41)


def words_of(text: str) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


@dataclass
class Match:
    """Words ``start:end`` of the text that stand in ``template`` as a run."""

    start: int
    end: int
    template: int


class LicenseAutomaton:
    """Suffix automaton over the word sequences of all phrases and templates."""

    def __init__(self, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES):
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.phrases = len(phrases)
        self.texts = [words_of(t) for t in (*phrases, *(text for _, text in templates))]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.holders = [-1], [0], [set()]
        for number, text in enumerate(self.texts):
            last = 0
            for word in text:
                last = self._extend(last, word)
                state = last
                while state > 0 and number not in self.holders[state]:
                    self.holders[state].add(number)
                    state = self.link[state]
        pairs = [(a, b) for text in self.texts for a, b in zip(text, text[1:])]
        self.pairs = np.unique(_pair_codes(next(text_blocks(pa.array([b"\n".join(p).decode() for p in pairs]))).words()))

    def _state(self, length: int, link: int, moves: dict, holders: set) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.holders.append(holders)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``state``'s longest run followed by ``word``, parted from longer runs if needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]), set(self.holders[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {}, set())
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes], first: int = 0) -> list[Match]:
        """The maximal matches of ``words``; ``first`` is the position of the first word in its text."""
        found, state, length = [], 0, 0
        for at, word in enumerate([*words, None], first):
            if length >= MIN_MATCH and word not in self.next[state]:
                found += [Match(at - length, at, t) for t in self.holders[state]]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        return found

    def phrase_starts(self, words: list[bytes], matches: list[Match]) -> dict[int, int]:
        """Phrase number by start, of the phrases that stand in matches (positions within ``words``)."""
        return {at: number for start, end in {(m.start, m.end) for m in matches} for number in range(self.phrases)
                for at in range(start, end - len(self.texts[number]) + 1)
                if words[at: at + len(self.texts[number])] == self.texts[number]}

    def covered(self, matches: list[Match]) -> dict[str, tuple[float, int, int]]:
        """For each label whose template a chain of matches covers: the share covered, and the chain's start and end."""
        best: dict[str, tuple[float, int, int]] = {}
        chains = defaultdict(list)
        for match in sorted(matches, key=lambda m: (m.template, m.start, m.end)):
            if match.template >= self.phrases:
                chains[match.template].append(match)
        for template, parts in chains.items():
            start, end, words = parts[0].start, parts[0].start, 0
            for part in parts:
                if part.start > end + MAX_GAP:
                    start, end, words = part.start, part.start, 0
                words += max(0, part.end - max(end, part.start))
                end = max(end, part.end)
                share = min(1.0, words / len(self.texts[template]))
                if share >= MIN_COVER and share > best.get(self.labels[template], (0,))[0]:
                    best[self.labels[template]] = share, start, end
        return best


def _pair_codes(words: Words) -> np.ndarray:
    at = np.arange(max(0, len(words) - 1))
    return _PAIRS.slices(words.hashes(), at, at + 2)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    A-Z are lower-cased; words consist of ASCII letters, digits and characters
    beyond ASCII. Returns ``id, n_words, n_base`` (places of a phrase),
    ``first_word, last_word`` (positions of the first and last phrase, else null),
    ``base_labels, labels`` (distinct, sorted, comma-joined; ``labels`` adds those
    of covered notices), ``score`` (largest share of a notice covered, 1 for a
    phrase, 0 for none) and ``spans`` (label, start and end word of notices).
    A null text has no words. Repeated rows each get a row; other columns are never read.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    shared = spark.sparkContext.broadcast(LicenseAutomaton(phrases, templates))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    schema = (f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double, spans array<struct<label:string,start:int,end:int>>")

    def scan(batches):
        automaton = shared.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words = block.lower().words(WORD_CHARACTER)
                codes = _pair_codes(words)
                at = np.minimum(np.searchsorted(automaton.pairs, codes), len(automaton.pairs) - 1)
                near = np.flatnonzero(automaton.pairs[at] == codes) if len(automaton.pairs) else at[:0]
                owner = np.searchsorted(words.bounds, near, "right") - 1
                # a match of two words or more lies within neighbouring pairs that the templates have
                new = np.flatnonzero((np.diff(near, prepend=-2) > 1) | (np.diff(owner, prepend=-1) > 0))
                found, starts = defaultdict(list), defaultdict(dict)
                for low, high in zip(near[new].tolist(), near[np.append(new, len(near))[1:] - 1].tolist() if len(new) else []):
                    document = int(np.searchsorted(words.bounds, low, "right")) - 1
                    begin, high = int(words.bounds[document]), min(high + 2, int(words.bounds[document + 1]))
                    run = [words.block.data[a:b].tobytes() for a, b in zip(words.starts[low:high], words.ends[low:high])]
                    matches = automaton.matches(run)
                    starts[document] |= {low - begin + p: n for p, n in automaton.phrase_starts(run, matches).items()}
                    found[document] += [Match(m.start + low - begin, m.end + low - begin, m.template) for m in matches]
                rows = []
                for document, n_words in enumerate(words.counts().tolist()):
                    places = starts.get(document, {})
                    notices = automaton.covered(found[document]) if document in found else {}
                    base = {automaton.labels[n] for n in places.values()}
                    rows.append({
                        "n_words": n_words, "n_base": len(places), "first_word": min(places, default=None),
                        "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | set(notices))),
                        "score": 1.0 if places else max((share for share, _, _ in notices.values()), default=0.0),
                        "spans": [{"label": x, "start": a, "end": b} for x, (_, a, b) in sorted(notices.items())]})
                result = pa.RecordBatch.from_pylist(rows, _ARROW)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), *result.columns],
                                                 ["id", *_ARROW.names])

    return docs.mapInArrow(scan, schema)


_ARROW = pa.schema({
    "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
    "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    "spans": pa.list_(pa.struct({"label": pa.string(), "start": pa.int32(), "end": pa.int32()}))})
