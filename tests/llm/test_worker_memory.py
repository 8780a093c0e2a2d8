"""Test the Python worker memory usage of the corpus operators. All texts are synthetic."""

import pyarrow as pa
from tokenizers import Tokenizer

from sproutcast.llm import language_id, tokens
from sproutcast.llm.tokens import Vocabulary, tokenize_and_chunk
from sproutcast.llm.words import text_portions
from tests.llm.corpus import documents, random_text

WORD_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1)


def test_language_model_fit_uses_bounded_batches(spark, monkeypatch):
    def text_portions_with_size_limit(column):
        if column.nbytes > 5 << 20:
            raise MemoryError(f"a batch of {column.nbytes} bytes")
        return text_portions(column)

    monkeypatch.setattr(language_id, "text_portions", text_portions_with_size_limit)
    docs = spark.range(800, numPartitions=1).selectExpr(
        "repeat('word ', 2000) AS text", "'en' AS lang"
    )
    assert language_id.LanguageModel.fit(docs).languages == ("en",)


def test_encoders_are_released_after_task_completes(spark):
    def count_live_encoders(batches):
        import gc

        for _ in batches:
            yield pa.record_batch(
                {
                    "alive": [
                        sum(
                            type(obj).__name__ == "_Encoder" for obj in gc.get_objects()
                        )
                    ]
                }
            )

    assert (
        tokenize_and_chunk(
            documents(spark, [(1, random_text(1, 50))]), WORD_VOCABULARY, 4096
        ).count()
        == 1
    )
    encoder_counts = spark.range(64, numPartitions=64).mapInArrow(
        count_live_encoders, "alive long"
    )
    assert {row.alive for row in encoder_counts.collect()} == {0}


def test_token_ids_are_correct_after_word_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    encoder = tokens._Encoder(WORD_VOCABULARY.definition())
    tokenizer = Tokenizer.from_str(WORD_VOCABULARY.definition())
    for seed in range(5):
        texts = [random_text(seed, 200), "", random_text(seed + 1, 30)]
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts)).rows()]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
