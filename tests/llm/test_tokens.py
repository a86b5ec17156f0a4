"""Token files, pieces, mixing and the pipeline."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from treeshred.llm import mixing, pieces, token_files
from treeshred.sinks.locations import fresh_folder

ODD = [None, "", " ", "a  b \n\n c", "it's don't", "a▁b", "\0\t\r", "漢字 é 😀", "x" * 5000, "<s><|endoftext|>", "same", "same"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = [(100 - i, text) for i, text in enumerate(ODD)]
    folder = fresh_folder(spark, "test-tokens")
    token_files.write_token_files(token_files.tokenize(spark.createDataFrame(rows, "doc_id long, text string"), path("byte_bpe_50k.json"), 2), folder)
    found, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[doc_id].start, np.frombuffer(found[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_remembered_words_keep_the_width_of_their_ids():
    narrow, wide = (token_files.encode_texts(path("byte_bpe_50k.json"), ["the same été, words"], 2, kind)[0] for kind in "HI")
    assert np.frombuffer(narrow, "<u2").tolist() == np.frombuffer(wide, "<u4").tolist()


def test_long_runs_of_ids_are_packed_whole():
    ids = np.random.default_rng(1).zipf(1.3, 50_000).clip(max=3000).astype(np.uint16)
    lengths = token_files.code_lengths(np.bincount(ids))
    payload, starts = token_files.pack(ids, lengths, token_files.canonical_codes(lengths))
    marks = starts[:: token_files.CHECKPOINT]
    assert (token_files.unpack(payload, np.array([len(ids)]), marks, lengths.astype(np.uint8).tobytes()) == ids).all()


def test_codes_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    for bits in (4, 5, 18):
        lengths = token_files.code_lengths(counts, bits)
        assert lengths.max() <= bits and lengths[0] == 0 and sum(2.0 ** -lengths[1:]) == 1


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_pieces_decode_to_the_text(spark, dropout):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    docs = spark.createDataFrame(list(enumerate([*ODD, "the international organisation " * 20])), "doc_id long, text string")
    encoded = pieces.encode(docs, path("piece_bpe_32k.model"), seed=4, dropout=dropout)
    for r in pieces.decode(encoded, path("piece_bpe_32k.model")).collect():
        assert r.decoded == r.text
        if r.text and pieces.SPACE not in r.text:
            assert model.decode(r.piece_ids) == r.text
            assert (r.piece_ids == model.encode(r.text)) or dropout


def test_each_occurrence_of_a_word_is_drawn_anew():
    own = pieces.Codec(path("piece_bpe_32k.model"), 1, 0.2)
    text = " ".join(["international"] * 500)
    first, second = own.encode([text, text], ["1", "2"])
    assert first.tolist() != second.tolist() and own.decode(first) == own.decode(second) == text
    words = "".join("/" * own.vocabulary.content[i].startswith(b" ") + f"{i}," for i in first).split("/")
    assert len(set(words)) > 5
    again = pieces.Codec(path("piece_bpe_32k.model"), 1, 0.2).encode(["other", text], ["0", "1"])[1]
    assert again.tolist() == first.tolist()


def test_remembered_segmentations_follow_the_agenda():
    """Each word must come out as if the agenda had drawn every candidate merge by itself."""
    own = pieces.Codec(path("piece_bpe_32k.model"), 1, 0.3)
    random.seed(1)
    parts = ["the", "ing", "a", "er", "q", "on", "é", "漢"]
    words = ["".join(random.choices(parts, k=random.choice([1, 2, 3, 5, 60]))) for _ in range(1500)]
    found = own.encode([" ".join(words)], ["7"])[0].tolist()
    key = pieces._mixed(np.array([pieces.zlib.crc32(b"7", 1)], np.uint32) + pieces._mixed(np.arange(1, 1501, dtype=np.uint32) * np.uint32(0x9E3779B1)))
    expected = []
    for word, k in zip(words, key.tolist(), strict=True):
        expected += pieces.segment("▁" + word, own.vocabulary, lambda place, k=k: pieces._draw(k, place) < own.below)
    assert found == expected


def test_skipped_merges_cost_one_more_segmentation_at_most(monkeypatch):
    """However many merges are skipped, a word is segmented once by itself and once for each occurrence."""
    segmented, segment_short = [], pieces.segment_short

    def counted(*args):
        result = segment_short(*args)
        segmented.append(len(result[1]))
        return result

    monkeypatch.setattr(pieces, "segment_short", counted)
    own = pieces.Codec(path("piece_bpe_32k.model"), 1, 0.5)
    own.encode([" ".join(["internationalisation"] * 300)], ["1"])
    assert 200 < sum(segmented) <= 301


def test_full_dropout_leaves_single_characters():
    own = pieces.Codec(path("piece_bpe_32k.model"), 1, 1.0)
    text = "the international organisation"
    assert len(own.encode([text], ["1"])[0]) == len(text) + 1 and own.encode([""], ["1"])[0].tolist() == []


def test_pieces_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(i, i // 50, "the international organisation " * 9) for i in range(100)], "doc_id long, turn int, text string")
    found = [
        {(r.doc_id, r.turn): r.piece_ids for r in pieces.encode(docs.repartition(n), path("piece_bpe_32k.model"), copy="turn").collect()}
        for n in (1, 7)
    ]
    assert found[0] == found[1] and len(set(map(str, found[0].values()))) > 90


def test_mix_meets_targets(spark):
    random.seed(1)
    rows = [(i, random.choice(["a", "b", "b", "b", None]), "w " * random.randint(0, 40), 7) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    found = mixing.with_copies(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size_
        taken[r.source] += r.size_ * r.copies
        assert 0 <= r.copies <= 2
    # Weights 3, 1, 2 for a, b, null; a and null stop at twice their size and b gets the rest.
    total = 1.5 * sum(sizes.values())
    targets = {"a": 2 * sizes["a"], None: 2 * sizes[None]}
    targets["b"] = total - sum(targets.values())
    assert all(abs(taken[s] - targets[s]) <= 40 for s in targets)
    assert sorted(map(str, found)) == sorted(map(str, mixing.with_copies(docs.repartition(5)).collect()))
    assert mixing.mix(docs).count() == sum(r.copies for r in found)


def test_pairing_keeps_the_sum():
    rng = np.random.default_rng(1)
    sizes, parts = rng.integers(1, 99, 500).astype(float), rng.random(500)
    rounded = mixing.pair_up(sizes, parts, rng.random(500))
    assert np.isclose((sizes * parts).sum(), (sizes * rounded).sum()) and ((rounded > 0) & (rounded < 1)).sum() <= 1


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    random.seed(6)
    kinds = {"en": ["the", "ing", "er", "and"], "fr": ["ou", "eau", "é", "les"]}
    rows = [
        (i, " ".join("".join(random.choices(kinds[lang], k=3)) for _ in range(80)), lang, f"s{i % 2}", 0)
        for i, lang in enumerate(["en", "fr"] * 15)
    ]
    rows += [(50, rows[0][1], "en", "s0", 0), (51, None, None, None, None), (52, "", "en", "s1", 0)]
    # Made-up rubbish: random letters, numbers with no letter, another script.
    rubbish = ["".join(random.choices("bcdfghjklmnpqrstvwxz ", k=400)), "½ ² 10", "Όλοι οι άνθρωποι " * 9]
    rows += [(60 + i, text, None, "s0", 0) for i, text in enumerate(rubbish)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), docs.schema)
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == left[1] == {*range(30), 50} and left[2] == set(range(30))
    assert all(r.lossless for r in corpus_pipeline.encode_pieces(spark, docs, "").collect())
