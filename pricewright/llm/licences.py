"""Find licence notices in texts and name their family.

A logistic regression on hashed word n-grams scores stretches of words for each licence family,
for "unknown" (a licence of no family listed here) and for "no licence".  Stretches may cross line breaks but not blank lines.  It is trained on short public notices, put into
ordinary text, against ordinary text alone.  A prediction counts once the stretch also shares
enough word pairs with a notice of that family.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix, ngram_hashes, place_words, word_hashes

#: Notices as projects print them, by family.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("apache", "This project is released under the Apache 2.0 license."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("bsd", "Distributed under the BSD 3-Clause License."),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("creative-commons", "Licensed under CC BY-SA 4.0."),
    ("creative-commons", "Licensed under CC BY-NC 4.0."),
    ("creative-commons", "Text is available under the Creative Commons Attribution-ShareAlike License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("gpl", "Released under the GNU GPL v2 or later."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("mit", "This software is distributed under the terms of the MIT license."),
    ("mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mozilla", "Licensed under the Mozilla Public License 2.0."),
    ("reserved", "All rights reserved."),
    ("reserved", "Copyright by the author. All rights reserved. No part of this publication may be reproduced."),
]
#: Notices of other licences; a star stands for any name.
OTHER_NOTICES = [
    "Released under the * License.",
    "Licensed under the * Public License, version 1.0.",
    "This work is distributed under the terms of the * licence.",
    "This project is covered by the * Software License Agreement.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This is free and unencumbered software released into the public domain.",
    "This font software is licensed under the SIL Open Font License, Version 1.1.",
    "Use of this software is subject to the end user license agreement.",
]
UNKNOWN = "unknown"
FAMILIES = [*sorted({family for family, _ in NOTICES}), UNKNOWN]
#: Words in the longest stretch that is scored (that of the longest notice), and hashed n-grams.
STRETCH, FEATURES = max(len(word_hashes(notice)) for _, notice in NOTICES), 1 << 19
#: The words of all notices, and the word pairs of each.
KNOWN = np.unique(np.concatenate([word_hashes(notice) for notice in [n for _, n in NOTICES] + OTHER_NOTICES]))
PAIRS = [(family, set(ngram_hashes(word_hashes(notice), 2).tolist())) for family, notice in NOTICES]
_MENTION = re.compile(r"licen[cs]|copyright|reserved|permi|gnu", re.IGNORECASE)


def read_features(words: np.ndarray) -> np.ndarray:
    """For each word the features of the word, and of the pair and triple that it ends; -1 for none."""
    found = np.full((len(words), 3), -1, np.int64)
    for n in (1, 2, 3):
        if len(words) >= n:
            found[n - 1:, n - 1] = ngram_hashes(words, n) % np.uint64(FEATURES)
    return found


class Classifier:
    """One weight per feature and class; class 0 is "no licence"."""

    def __init__(self):
        self.weights = np.zeros((FEATURES + 1, len(FAMILIES) + 1), np.float32)
        self.bias = np.zeros(len(FAMILIES) + 1, np.float32)
        self.scale = 1.0

    def fit(self, examples: list[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.2) -> None:
        """Adagrad on the log loss with a small penalty on the weights."""
        draw, squares = np.random.default_rng(0), np.full_like(self.weights, 0.1)
        for _ in range(epochs):
            for i in draw.permutation(len(examples)):
                features = examples[i]
                error = _softmax(self.weights[features].sum(axis=0) + self.bias)
                error[labels[i]] -= 1
                squares[features] += error * error
                self.weights[features] -= rate * (error / np.sqrt(squares[features]) + 1e-4 * self.weights[features])
                self.bias -= 0.01 * error

    def calibrate(self, examples: list[np.ndarray], labels: np.ndarray) -> None:
        """Scale the logits so that probabilities fit examples that training did not see."""
        logits = np.array([self.weights[f].sum(axis=0) + self.bias for f in examples])
        loss = [-np.log(_softmax(logits * s)[np.arange(len(labels)), labels] + 1e-12).mean() for s in np.geomspace(0.1, 4, 40)]
        self.scale = float(np.geomspace(0.1, 4, 40)[int(np.argmin(loss))])

    def scan(self, text: str, least: float, overlap: float) -> list[tuple[int, int, int, int, float, float]]:
        """(line, first byte, last byte + 1, family, probability, similarity) of every stretch in
        which some family reaches ``least`` and that overlaps no likelier one, or none that has
        ``overlap`` of a known notice.  Blank lines end paragraphs."""
        words, starts = place_words(text)
        if not len(words):
            return []
        n, breaks = len(words), np.flatnonzero(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) == 10)
        line = np.searchsorted(breaks, starts)
        paragraph = np.cumsum(np.diff(line, prepend=line[0]) > 1)
        stop = np.searchsorted(paragraph, paragraph, side="right")
        total = np.zeros((n + 1, len(self.bias)))
        np.cumsum(self.weights[read_features(words)].sum(axis=1), axis=0, out=total[1:], dtype=np.float64)

        # Most places favour "no licence" by far; only the others are searched for the best stretch.
        near, at = np.zeros(n + 1, np.int64), np.flatnonzero(np.isin(words, KNOWN))
        for length in (STRETCH // 4, STRETCH // 2, STRETCH):
            end = np.minimum(at + length, stop[at])
            logits = total[end] - total[at] + self.bias
            likely = logits[:, 1:].max(axis=1) > logits[:, 0]
            np.add.at(near, at[likely], 1)
            np.add.at(near, end[likely], -1)
        at = at[np.cumsum(near)[at] > 0]
        if not len(at):
            return []
        # A stretch starts and ends with words that notices have.
        is_end, found = np.zeros(n + 1, bool), []
        is_end[at + 1] = True
        for length in range(1, STRETCH + 1):
            first = at[at + length <= stop[at]]
            first = first[is_end[first + length]]
            logits = (total[first + length] - total[first] + self.bias) * self.scale
            family = logits[:, 1:].argmax(axis=1)
            own = logits[np.arange(len(first)), family + 1]
            logits[np.arange(len(first)), family + 1] = -np.inf
            odds = own - np.logaddexp.reduce(logits, axis=1)
            enough = odds >= np.log(least / (1 - least))
            found.append(np.stack([odds, first, first + length, family], axis=1)[enough])
        found, taken, best = np.concatenate(found), bytearray(n), []
        found = found[np.lexsort((found[:, 1], -found[:, 0]))].tolist()
        # Stretches that a known notice confirms come first, the likelier ones before others.
        for confirmed in (True, False):
            for odds, *place in found:
                a, b, family = map(int, place)
                if taken.find(1, a, b) >= 0 or confirmed and FAMILIES[family] == UNKNOWN:
                    continue
                a, b, similarity = match_notice(words, a, b, FAMILIES[family])
                if confirmed <= (similarity >= overlap):
                    taken[a:b] = b"\1" * (b - a)
                    best.append((int(line[a]), int(starts[a]), int(starts[b]) if b < n else None, family,
                                 float(1 / (1 + np.exp(-odds))), similarity))
        return sorted(best, key=lambda x: x[1])


def match_notice(words: np.ndarray, first: int, last: int, family: str) -> tuple[int, int, float]:
    """The stretch without the ordinary words around its notice, and the share of word pairs that
    it has of the family's closest notice.  An unknown licence has none."""
    if family == UNKNOWN:
        return first, last, 0.0
    pairs = ngram_hashes(words[first:last], 2).tolist()
    similarity, own = max(((len(own.intersection(pairs)) / len(own), own) for name, own in PAIRS if name == family),
                          key=lambda x: x[0])
    held = [i for i, pair in enumerate(pairs) if pair in own]
    return (first + held[0], min(first + held[-1] + 2, last), similarity) if held else (first, last, 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_classifier(texts: list[str], copies: int = 60) -> Classifier:
    """Learn from the notices, ``copies`` variants each, and from stretches of ordinary texts.

    A variant misses some words and may stand between ordinary words.  Paragraphs of ``texts`` that
    mention licences themselves are not taken as ordinary.  One variant in five is kept for
    calibration.
    """
    draw = np.random.default_rng(0)
    plain = [w for w in (word_hashes(line) for t in texts for paragraph in re.split(r"\n\s*\n", t)
                         if not _MENTION.search(paragraph) for line in paragraph.split("\n")) if len(w)]
    plain = plain or [mix(np.arange(1, 200, dtype=np.uint64))]

    def ordinary(n: int) -> np.ndarray:
        line = plain[draw.integers(len(plain))]
        at = draw.integers(max(1, len(line) - n + 1))
        return line[at:at + n]

    examples, labels = [], []
    for family, notice in NOTICES + [(UNKNOWN, notice) for notice in OTHER_NOTICES]:
        parts = [word_hashes(part) for part in notice.split("*")]
        for k in range(copies):
            words = np.concatenate([parts[0], *[w for part in parts[1:] for w in (ordinary(int(draw.integers(1, 4))), part)]])
            kept = words[draw.random(len(words)) > (0.1 if k else 0)][:STRETCH]
            around = (STRETCH - len(kept)) * (k % 2)
            before = draw.integers(around + 1)
            examples.append(np.concatenate([ordinary(before)[:before], kept, ordinary(around - before)[:around - before]]))
            labels.append(FAMILIES.index(family) + 1)
    for _ in range(2 * len(examples)):
        examples.append(ordinary(int(draw.integers(1, STRETCH + 1))))
        labels.append(0)
    features = [f[f >= 0] for f in map(read_features, examples)]
    held = np.arange(len(features)) % 5 == 4
    model, labels = Classifier(), np.array(labels)
    model.fit([f for f, h in zip(features, held) if not h], labels[~held])
    model.calibrate([f for f, h in zip(features, held) if h], labels[held])
    return model


def find_licences(docs: DataFrame, sample: int = 400, least: float = 0.5, overlap: float = 0.6) -> DataFrame:
    """Licence notices in documents (``doc_id``, ``text``), one row per notice.

    Returns doc_id, paragraph (the line, from 0, on which the notice starts), family, probability,
    similarity (share of a known notice's word pairs that the stretch holds, for the closest
    notice), confirmed (similarity of at least ``overlap``) and notice (the words).  Licences of no
    listed family are "unknown" and never confirmed.  Ordinary text is learned from ``sample``
    documents picked by a hash of doc_id; all documents are scanned whole.

    Null and empty texts have no paragraphs.  Repeated rows are each scanned; other columns are
    ignored.
    """
    # Hashes are picked first, so that only the texts of the sample move.
    rows, key = docs.where("text is not null").select("doc_id", "text"), F.xxhash64("doc_id", "text")
    picked = [r.key for r in rows.select(key.alias("key")).orderBy("key").limit(sample).collect()]
    texts = rows.where(key.isin(picked)).distinct().orderBy("doc_id", "text").collect()
    model = docs.sparkSession.sparkContext.broadcast(train_classifier([r.text for r in texts]))

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                raw = (text or "").encode("utf-8", "surrogatepass")
                for line, first, last, family, chance, near in model.value.scan(text or "", least, overlap):
                    rows.append((doc_id, line, FAMILIES[family], chance, near, near >= overlap,
                                 raw[first:last].decode("utf-8", "replace").strip()))
            yield pd.DataFrame(rows, columns=["doc_id", "paragraph", "family", "probability", "similarity", "confirmed", "notice"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        scan, "doc_id long, paragraph int, family string, probability double, similarity double, confirmed boolean, notice string")
