import numpy as np
import pyarrow as pa

from moodmill.cluster import create_small_df
from moodmill.models import word2vec
from moodmill.models.skip_gram import FoldMetadata, EmbeddingShard, train


def test_shard_emits_only_vector_and_negative_sample_messages():
    words = pa.array(["good", "bad"])
    shard = EmbeddingShard(
        0, FoldMetadata(0, 0, 1, 5, 4.0), words, np.array([3, 2]), dimensions=4, seed=1
    )
    shard.take_orders({3: (0, words)})
    assert [(dest, kind) for dest, (kind, *_) in shard.letters()] == [
        (3, "vectors"),
        (0, "negatives"),
    ]


def test_each_rare_word_is_routed_to_one_tile_without_changing_embeddings(
    spark, monkeypatch
):
    texts = [(0, f"a b c d rare{i % 20} e f g h") for i in range(60)]
    corpus_df = create_small_df(spark, texts, "fold int, clean string")
    tile_words = []

    def spy_train(tiles, shards, passes):
        tile_words[:] = tiles.flatMap(lambda tile: tile.words.to_pylist()).collect()
        return train(tiles, shards, passes)

    def fit_embeddings() -> list:
        embeddings_df = word2vec.WordEmbedder(dimensions=4, passes=2).fit(corpus_df)
        return [row.embedding for row in sorted(embeddings_df.collect())]

    expected = fit_embeddings()
    monkeypatch.setattr(word2vec, "train", spy_train)
    monkeypatch.setattr(word2vec, "_COMMON_WORDS", 8)
    np.testing.assert_allclose(fit_embeddings(), expected, atol=1e-6)
    assert sum(word.startswith("rare") for word in tile_words) == 20
