import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from counterflow.llm import memory, near_dedup
from counterflow.llm.queries import training_pieces
from tests.llm.corpus import create_documents_df


def test_memory_is_released_after_each_batch_and_on_completion(monkeypatch):
    events = []
    monkeypatch.setattr(memory, "release_memory", lambda: events.append("released"))

    def process_batches(batches):
        yield from batches
        events.append("ended")

    batches = [pa.record_batch({"n": [n]}) for n in range(2)]
    assert list(memory.with_memory_release(process_batches)(iter(batches))) == batches
    assert events == ["released", "released", "ended", "released"]


def test_tokenizer_processes_text_in_one_megabyte_batches(spark, monkeypatch):
    docs = create_documents_df(spark, [])
    release_calls = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, func, schema: func)
    monkeypatch.setattr(memory, "release_memory", lambda: release_calls.append(True))
    batch = pa.record_batch(
        {"doc_id": list(range(6)), "text": ["one two " * 2**16] * 6}
    )
    output_batches = list(training_pieces(docs)(iter([batch])))
    assert [output["doc_id"].unique().to_pylist() for output in output_batches] == [
        [0, 1],
        [2, 3],
        [4, 5],
    ] and len(release_calls) == 4


def test_sketch_input_batches_are_bounded_in_size(spark, monkeypatch):
    @arrow_udf("string")
    def check_batch_size(texts: pa.Array) -> pa.Array:
        if texts.nbytes > 2**22:
            raise ValueError(f"A batch of {texts.nbytes} bytes")
        return texts

    original_sketch = near_dedup.sketch
    monkeypatch.setattr(
        near_dedup,
        "sketch",
        lambda text, *args: original_sketch(check_batch_size(text), *args),
    )
    text_expr = "repeat(concat(id % 2, 'word '), 10000) AS text"
    docs = spark.range(100, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    assert near_dedup.find_near_duplicates(docs).filter("kept").count() == 2
