"""Finding license phrases and notices by voting on diagonals.

Every run of three words in a document is joined with the places of the same run in the license
texts. Matches of one license text that lie on the same diagonal (place in the document less place
in the license text) vote for one occurrence that starts there. A phrase counts where all its runs
vote for one diagonal. A longer notice may have lost, gained or changed a few words, which moves
what follows to a neighbouring diagonal; such diagonals are merged, and the merged span is accepted
if it covers most of the notice within about its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm import words

RUN = 3  # words
LEAST_COVER = 0.7  # of a notice of at least LONG runs; a shorter one must be complete
LONG = 10
MOST_SHIFT = 4  # words between neighbouring diagonals of one occurrence

# Phrases that name a license by themselves.
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

# Notices, as their licenses word them.
NOTICES = [
    ("gnu general public license version 3", "gpl-3"),
    ("gnu general public license version 2", "gpl-2"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license version 2", "mpl-2"),
    ("eclipse public license", "epl"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is "
     "distributed on an as is basis without warranties or conditions of any kind", "apache-2"),
]
_END = -1  # stands for the run that closes each document, which makes every document match once


def _runs(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, runs = [], []
        for _, _, data, offsets in words.text_chunks(batch.column(1)):
            hashes, first = words.word_hashes(data, offsets, words.NOT_ALPHANUMERIC)
            grams = words.ngram_hashes(hashes, RUN).view(np.int64)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                counts.append(b - a)
                runs.append(np.append(grams[a:max(a, b - RUN + 1)], end))
        sizes = np.concatenate(([0], np.cumsum([len(r) for r in runs])))
        values = pa.array(np.concatenate(runs) if runs else np.zeros(0, np.int64))
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64()),
                               pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values)],
                              names=["doc_id", "text_key", "n_words", "runs"])


def _license_runs(texts: list[str]) -> list[tuple[int, int, int]]:
    rows = [(_END, _END, 0)]
    for number, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        hashes, _ = words.word_hashes(data, np.array([0, len(data)]), words.NOT_ALPHANUMERIC)
        rows += [(int(g), number, place) for place, g in enumerate(words.ngram_hashes(hashes, RUN).view(np.int64))]
    return rows


def scan(docs: DataFrame, phrases: list[tuple[str, str]] | None = None, notices: list[tuple[str, str]] | None = None
         ) -> DataFrame:
    """License phrases and notices in ``docs`` (``doc_id``, ``text``); one row for each row.

    ``n_words``: words of letters and digits. ``n_base``, ``first_word`` and ``last_word``: all places
    of phrases, the smallest and the largest start (null if there is none). ``base_labels`` and
    ``labels``: distinct sorted labels of phrases, and of phrases and notices. ``score``: the largest
    share of a phrase or notice that was found, 0 without any. Null and empty texts have no words and
    no labels. Repeated rows give equal results. Other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    spark = docs.sparkSession
    entries = [*phrases, *notices]
    places = spark.createDataFrame(_license_runs([t for t, _ in entries]), "run long, entry int, place int")
    about = spark.createDataFrame([(i, label, len(text.split()) - RUN + 1, i < len(phrases))
                                   for i, (text, label) in enumerate(entries)] + [(_END, "", 1, False)],
                                  "entry int, label string, size int, is_phrase boolean")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    runs = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
            .mapInArrow(partial(_runs, end=_END), "doc_id long, text_key long, n_words long, runs array<long>"))
    key = ["doc_id", "text_key", "n_words"]
    # The license texts are a constant of a few hundred runs.
    hits = (runs.select(*key, F.posexplode("runs").alias("at", "run")).join(F.broadcast(places), "run")
            .withColumn("diagonal", F.when(F.col("entry") == _END, 0).otherwise(F.col("at") - F.col("place"))))
    diagonals = (hits.repartition("doc_id", "text_key").groupBy(*key, "entry", "diagonal")
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("first_at"), F.max("at").alias("last_at"),
                      F.count(F.lit(1)).alias("copies")).join(F.broadcast(about), "entry"))
    order = Window.partitionBy(*key, "entry").orderBy("diagonal")
    opens = F.col("is_phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > MOST_SHIFT, F.lit(True))
    merged = (diagonals.withColumn("opens", opens.cast("int")).withColumn("occurrence", F.sum("opens").over(order))
              .groupBy(*key, "entry", "label", "size", "is_phrase", "occurrence")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
                   (F.max("last_at") - F.min("first_at") + 1).alias("length"), F.min("diagonal").alias("start"),
                   F.max("copies").alias("copies")))
    cover = F.col("found") / F.col("size")
    real = F.col("entry") != _END
    phrase = real & F.col("is_phrase") & (F.col("found") == F.col("size"))
    notice = (real & ~F.col("is_phrase") & (cover >= F.when(F.col("size") >= LONG, LEAST_COVER).otherwise(1.0))
              & (F.col("length") <= F.col("size") * 1.5 + MOST_SHIFT))
    return (merged.groupBy(*key)
            .agg(F.count(F.when(phrase, 1)).alias("n_base"),
                 F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
                 F.array_join(F.array_sort(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
                 F.array_join(F.array_sort(F.collect_set(F.when(phrase | notice, F.col("label")))), ",").alias("labels"),
                 F.coalesce(F.max(F.when(phrase | notice, cover)), F.lit(0.0)).alias("score"),
                 F.max(F.when(~real, F.col("copies"))).cast("int").alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .drop("copies", "copy", "text_key"))
