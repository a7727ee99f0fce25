"""Test token counts against the Hugging Face and SentencePiece unigram tokenizers."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from tagtide.llm import queries, token_counts
from tagtide.llm.token_counts import (
    SPACE_MARK,
    Vocabulary,
    count_tokens,
    summarize_token_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import rows, sample_dir

SENTENCEPIECE_PATH = tokenizer_file("piece_bpe_32k.model")


def unigram_tokenizer(vocabulary):
    min_score = min(vocabulary.scores.values())
    special_tokens = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*special_tokens, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
        )
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend(SPACE_MARK), normalizers.Replace(" ", SPACE_MARK)]
    )
    return tokenizer


def test_document_token_counts_match_unigram_tokenizer(spark):
    data_dir = sample_dir("sf0.001")
    tokenizer = unigram_tokenizer(
        Vocabulary.from_sentencepiece(SENTENCEPIECE_PATH).with_zipf_scores()
    )
    texts = rows(queries.read_corpus(spark, data_dir).select("doc_id", "text"))
    actual = rows(
        queries.document_token_counts(spark, data_dir).select("doc_id", "n_tokens")
    )
    assert actual == [(doc_id, len(tokenizer.encode(text))) for doc_id, text in texts]


def test_count_tokens_handles_edge_cases(spark):
    vocabulary = Vocabulary.from_sentencepiece(SENTENCEPIECE_PATH).with_zipf_scores()
    tokenizer = unigram_tokenizer(vocabulary)
    records = [*enumerate(EDGE_CASE_TEXTS)] * 2
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, records)), vocabulary
    )
    expected = sorted(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in records
    )
    assert rows(counts_df.select("doc_id", "n_tokens")) == expected
    counts = [n for _, n in expected]
    assert rows(summarize_token_counts(counts_df, "source")) == [
        (None, len(records), sum(counts), max(counts))
    ]
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


@pytest.mark.parametrize("seed", range(60))
def test_counts_match_tokenizer_on_ties_and_unknown_characters(seed):
    rng = random.Random(seed)
    alphabet = "abé" + SPACE_MARK * (seed % 3 == 0)
    pieces = {
        SPACE_MARK * rng.randint(0, 1)
        + "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
        for _ in range(25)
    }
    scores = {
        piece: -float(len(piece) + rng.randint(0, 1)) for piece in sorted(pieces - {""})
    }
    vocabulary = Vocabulary(scores, byte_fallback=seed < 30)
    texts = [
        "".join(rng.choices(f"aaabbé  雨{SPACE_MARK}", k=rng.randint(0, 25)))
        for _ in range(200)
    ]
    counts, _ = token_counts._UnigramTokenCounter(
        vocabulary.scores, vocabulary.byte_fallback
    )(pa.array(texts))
    assert counts.tolist() == [
        len(encoding) for encoding in unigram_tokenizer(vocabulary).encode_batch(texts)
    ]


def test_counts_with_stored_scores_match_sentencepiece_unigram_mode():
    # These bytes append "trainer_spec { model_type: UNIGRAM }" to the model.
    processor = SentencePieceProcessor(
        model_proto=Path(SENTENCEPIECE_PATH).read_bytes() + b"\x12\x02\x18\x01"
    )
    vocabulary = Vocabulary.from_sentencepiece(SENTENCEPIECE_PATH)
    texts = [text for text in EDGE_CASE_TEXTS[1:] if len(text) < 100]
    counts, _ = token_counts._UnigramTokenCounter(
        vocabulary.scores, vocabulary.byte_fallback
    )(pa.array(texts))
    assert counts.tolist() == [len(ids) for ids in processor.encode(texts)]
