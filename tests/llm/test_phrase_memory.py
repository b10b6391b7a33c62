"""How much text a task that counts phrases writes at once."""

import numpy as np
import pandas as pd
import pyarrow as pa

from lapse.llm import collocations


class Task:
    """Runs what would run in a task, here and on made-up text."""

    def __init__(self):
        self.batch = pd.DataFrame({"lang": ["en"], "text": [" ".join(f"w{n}" for n in range(60_000))]})

    def mapInPandas(self, count, schema):
        self.written = [part for part in count(iter([self.batch])) if part["phrase"].notna().any()]
        return self

    def groupBy(self, *keys):
        return self

    def agg(self, *sums):
        return self

    def where(self, condition):
        return self


def test_rare_words_and_phrases_are_written_in_slices(spark):
    known = collocations.Ranked(["en"], np.zeros(1, int), pa.array([b"w0"], pa.large_binary()), [], False)
    for count, rows in ((lambda task: collocations._count_words(task), 60_000), (lambda task: collocations._count_phrases(task, 2, known, 10), 59_999)):
        written = count(Task()).written
        assert sum(map(len, written)) == rows == len({p for part in written for p in part["phrase"]})
        assert max(map(len, written)) <= collocations.WRITTEN
