"""Every filtering stage keeps columns whose names it uses itself."""

import re

import pytest
from pyspark.sql import functions as F

from odd_documents import documents
from sluice.llm import decontamination, near_duplicates, repeats, toxicity

MODEL = toxicity.WordModel(toxicity.np.zeros(toxicity.BUCKETS, toxicity.np.float32), -1.0)


@pytest.mark.parametrize("module, stage", [
    (toxicity, lambda d: toxicity.without_toxic(d, MODEL)), (near_duplicates, near_duplicates.without_near_duplicates), (repeats, repeats.without_repeats),
    (decontamination, lambda d: decontamination.decontaminate(d, d.sparkSession.createDataFrame([(1, "some item")], "item_id long, text string")))],
    ids=["toxicity", "near_duplicates", "repeats", "decontamination"])
def test_columns_keep_their_values(spark, module, stage):
    with open(module.__file__) as source:
        names = {n.lower() for n in re.findall(r'"([A-Za-z_]\w*)"', source.read())} | {"others", "c0", "row"}
    names = sorted(names - {"doc_id", "text"})
    table = documents(spark, ["one text", None, "another text with words", ""]).select("doc_id", "text")
    table = table.select(F.lit(0).alias("first column"), "*", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names))
    found = stage(table)
    assert found.columns == table.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, table.collect()))
