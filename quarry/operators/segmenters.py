"""Running a caller's word segmenter over a corpus.

Dictionary segmenters are per-row libraries; this wraps one as an Arrow-batched
``mapInPandas`` step so each task segments its own articles.  The segmenter takes
a text and returns ``(term, tag)`` pairs; terms tagged as punctuation (``w``) or
without a tag are dropped, as are stop words, and positions count kept terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Segmenter = Callable[[str], Iterable[tuple[str, str | None]]]

SEGMENT_SCHEMA = "path string, pos int, term string, tag string"


def segment_with(articles: DataFrame, segmenter: Segmenter, stop_words: Iterable[str] = (),
                 drop_tags: Iterable[str] = ("w",), content_col: str = "content") -> DataFrame:
    """(path, pos, term, tag) for every kept term of every article."""
    stops = frozenset(stop_words)
    dropped = frozenset(drop_tags)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, text in zip(batch["path"], batch[content_col]):
                pos = 0
                for term, tag in segmenter(text or ""):
                    if tag is None or tag in dropped or term in stops:
                        continue
                    rows.append((path, pos, term, tag))
                    pos += 1
            yield pd.DataFrame(rows, columns=["path", "pos", "term", "tag"])

    return articles.select("path", content_col).mapInPandas(run, SEGMENT_SCHEMA)
