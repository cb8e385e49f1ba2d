"""Tests for the built-in corpus queries against reference computations on the sample tables."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from chaintill.llm import queries
from tests.builders import values
from tests.llm.brute_force import (
    find_similar_pairs,
    brute_force_suffix_dedup,
    cosine_similarity_matrix,
    shingles,
    find_connected_components,
)

QUERIES = (
    queries.repeated_passages,
    queries.similar_documents,
    queries.embedding_duplicates,
    queries.similar_vectors,
    queries.source_mix,
    queries.page_texts,
    queries.document_shards,
    queries.packed_sequences,
)


@pytest.fixture(scope="module")
def result(spark, sample_folder):
    """Yield a function that returns a query's sorted rows.

    The queries run concurrently because they spend most of their time waiting on Spark.
    """

    def run_query(query) -> list[tuple]:
        return values(query(spark.newSession(), sample_folder))

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(spark, sample_folder) -> dict[int, str]:
    rows = values(queries.read(spark, sample_folder, "documents"), "doc_id", "text")
    return {doc_id: text or "" for doc_id, text in rows}


@pytest.fixture(scope="module")
def vectors(spark, sample_folder) -> dict[int, list | None]:
    return dict(
        values(queries.read(spark, sample_folder, "embeddings"), "vec_id", "embedding")
    )


def test_repeated_passages(result, texts):
    reference = zip(texts.items(), brute_force_suffix_dedup(list(texts.values()), 400))
    assert result(queries.repeated_passages) == [
        (
            doc_id,
            size,
            size - len(deduped),
            len(removed),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (removed, deduped) in reference
        for size in [len(text.encode())]
    ]


def test_similar_documents(result, texts):
    shingle_sets = [set(map(hash, shingles(text, 4))) for text in texts.values()]
    components = find_connected_components(
        list(texts), find_similar_pairs(shingle_sets, 85)
    )
    assert result(queries.similar_documents) == list(
        zip(texts, map(len, shingle_sets), components)
    )


def test_embedding_duplicates(result, vectors):
    rows = result(queries.embedding_duplicates)
    assert [vec_id for vec_id, *_ in rows] == list(vectors)
    assert all(
        is_kept == (vec_id == canonical_id) and (is_kept or edges)
        for vec_id, edges, canonical_id, is_kept in rows
    )


def test_similar_vectors(result, vectors):
    ids = [vec_id for vec_id, vector in vectors.items() if vector]
    similarities = cosine_similarity_matrix(
        np.array([vectors[vec_id] for vec_id in ids])
    ) - 2 * np.eye(len(ids))
    top_k = {
        query_id: np.argsort(-row)[:5]
        for query_id, row in zip(ids, similarities)
        if query_id % 50 == 0
    }
    expected = {
        (query_id, ids[i]) for query_id, indices in top_k.items() for i in indices
    }
    actual = {
        (query_id, vec_id) for query_id, _, vec_id, _ in result(queries.similar_vectors)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_source_mix(result, texts):
    samples = result(queries.source_mix)
    total_tokens = sum(len(text.encode().split()) for text in texts.values())
    assert sum(tokens for _, _, tokens, *_ in samples) == pytest.approx(
        total_tokens, rel=0.03
    )
    assert set(Counter(doc_id for doc_id, *_ in samples).values()) == {1, 2}


def test_page_texts(spark, sample_folder, result):
    def extract_article(page: str | None) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1] if page else ""
        blocks = [
            html.unescape(re.sub("<.*?>", "", block))
            for block in inner_html.split("<p>")
        ]
        return "\n\n".join(" ".join(block.split()) for block in blocks if block.strip())

    pages = values(queries.read(spark, sample_folder, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert result(queries.page_texts) == expected


def test_document_shards(result, texts):
    rows = result(queries.document_shards)
    shard_sizes = Counter()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in encoded.items()
    ]
    assert [row[:3] for row in rows] == expected
    for _, size, _, _, shard, *_ in rows:
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_packed_sequences(result, texts):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    sequences = defaultdict(list)
    for doc_id, _, start, length, checksum, sequence_id, offset in result(
        queries.packed_sequences
    ):
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        sequences[sequence_id] += range(offset, offset + length)
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        sorted(positions) == list(range(min(len(positions), 2048)))
        for positions in sequences.values()
    )
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and len(sequences) < 1.005 * total_tokens / 2048
    )
