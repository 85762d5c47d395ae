import corpus_pipeline
from squadlens.llm import packing, queries


def test_stages_narrow_the_corpus_and_keep_its_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = queries.documents(spark, folder)
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == queries.documents(spark, folder).columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        counts.append(docs.count())
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0 < counts[4]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.agg({"length": "sum"}).first()[0] == sum(len(packing.encode(r["text"], packing.tokenizer_file())) + 1 for r in docs.collect())
