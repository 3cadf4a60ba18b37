"""Bounded samples of labelled texts for fitting a classifier."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.simhash import fingerprint

# Most labels that a classifier is fitted for.
MAX_LABELS = 200
# Longer texts are left out of samples (not out of predictions).
MAX_TEXT_BYTES = 1 << 20


def labelled_sample(labelled: DataFrame, per_label: int) -> list[tuple[str, object, float]]:
    """About ``per_label`` texts of each label, picked by a hash of their ids.

    Returns text, label and how many rows of the table each text stands for.
    ``labelled`` has ``id``, ``text`` and ``label``; rows with a NULL text or
    label are left out.  Of texts that nearly repeat each other one is kept,
    so that what a group of copies shares doesn't look typical of its label.
    """
    usable = labelled.where("text is not null and label is not null")
    counts = usable.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} labels")
    if not counts:
        return []
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000))
    picked = F.lit(False)
    for row in counts:
        picked = picked | ((F.col("label") == F.lit(row["label"])) & (draw < F.lit(round(1e6 * per_label / row["count"]))))
    rows = usable.where(picked & (F.octet_length("text") <= MAX_TEXT_BYTES)).select("id", "text", "label").collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"]))
    prints = np.array([fingerprint(r["text"]) for r in rows], np.uint64)
    kept: list[int] = []
    for i, value in enumerate(prints):
        if not (np.bitwise_count(prints[kept] ^ value) <= 6).any():
            kept.append(i)
    taken = Counter(rows[i]["label"] for i in kept)
    weight = {r["label"]: r["count"] / max(1, taken[r["label"]]) for r in counts}
    return [(rows[i]["text"], rows[i]["label"], weight[rows[i]["label"]]) for i in kept]
