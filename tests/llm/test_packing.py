"""Packing: the same ids as the tokenizer gives, all of them in place, and little padding."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hotcube.llm.packing import Encoder, pack, plan
from hotcube.llm.queries import word_tokenizer

ODD = ["It's <|endoftext|> we'LL ÉCOLE İstanbul ΑΣ ß ẞ éa \x1c x\x85y a\xa0b ½ ² 12,3 ...!? don't. Then, then.", "", " \n",
       "ǅ ŉ é, É! ​ ÿ÷ × end.", "word " * 30, "a" * 5000]


def test_ids_equal_those_of_the_tokenizer():
    encoder, whole = Encoder(word_tokenizer()), Tokenizer.from_file(word_tokenizer())
    for text in ODD:
        ids = np.frombuffer(encoder.encode(text.encode()), encoder.dtype).tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lengths", [{2100: 1000}, {1: 5}, {4095: 3, 1: 3, 2000: 77, 2097: 70}, {}, {1500: 900, 1400: 30},
                                     {k: 50 for k in range(1, 4096, 7)}])
def test_plans_place_everything_with_little_padding(lengths):
    chosen, wholes = plan(3, lengths), 3
    tokens = wholes * 4096 + sum(k * n for k, n in lengths.items())
    assert chosen.sequences * 4096 - tokens <= max(2 * 4096, 0.015 * tokens)
    filled = np.zeros(chosen.sequences, np.int64)
    sizes = {4096: wholes}
    for rest, n in lengths.items():
        for piece in [chosen.cut] * (rest // chosen.cut) + [rest % chosen.cut] * (rest % chosen.cut > 0):
            sizes[piece] = sizes.get(piece, 0) + n
    taken = {}
    for length, n in sizes.items():
        size = -(-length // chosen.step)
        ranks = np.arange(taken.get(size, 0), taken.get(size, 0) + n)
        taken[size] = taken.get(size, 0) + n
        np.add.at(filled, chosen.sequence(np.full(n, size), ranks), length)
    assert filled.max() <= 4096


def test_plans_end_in_a_process_that_started_spark(spark):
    spark.range(10).count()
    lengths = {k: 40 + k % 7 for k in range(1, 4096, 3)}
    chosen = plan(0, lengths)
    assert chosen.step == 8
    assert chosen.sequences * 4096 <= 1.01 * sum(k * n for k, n in lengths.items())


def test_every_token_is_in_its_place(spark):
    rng = random.Random(4)
    words = ["the", "cat", "sat.", "naïve", "42", "on,", "mats"]
    rows = [(k, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 90, 300])))) for k in range(150)]
    rows += [(7, "twice"), (7, "twice"), (None, "no id"), (900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack(docs.repartition(4), word_tokenizer(), end_id=2, length=128)
    pieces = packed.pieces.toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces["offset"] == pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 128
    sequences = {r["sequence_id"]: r["ids"] for r in packed.sequences().collect()}
    assert all(len(ids) == 128 or len(ids) & (len(ids) - 1) == 0 for ids in sequences.values())
    back = {}
    for p in pieces.sort_values("start").itertuples():
        ids = sequences[p.sequence_id][p.offset:p.offset + p.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == p.ids_crc32
        back.setdefault(p.row, []).extend(ids)
    whole = Tokenizer.from_file(word_tokenizer())
    assert sorted(back.values()) == sorted(whole.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer(), end_id=2).pieces.count() == 0


def test_tokenizer_folder_is_a_setting():
    assert word_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
