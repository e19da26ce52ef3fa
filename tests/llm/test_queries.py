"""What the text queries return over a folder of tables: names, types and digests, worked out again in plain Python."""

import hashlib
import os
import re
import zlib

import duckdb
import pytest

from hotcube.llm import queries as Q

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(tables):
    return duckdb.sql(f"select doc_id, text from read_parquet('{tables}/documents.parquet')").fetchall()


def rows(found, columns):
    assert [c for c in found.dtypes if c[0] in columns] == list(columns.items())
    return sorted(tuple(r) for r in found.select(*columns).collect())


def test_benchmark_hits(spark, tables, texts):
    windows = {}
    for item, text in duckdb.sql(f"select item_id, text from read_parquet('{tables}/benchmark.parquet')").fetchall():
        words = WORD.findall(lower(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    wanted = []
    for doc, text in texts:
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                owners = windows.get(tuple(words[k:k + size]))
                if owners:
                    hit.update(range(k, k + size))
                    items |= owners
        items = sorted(str(i) for i in items if i is not None)
        wanted.append((doc, len(words), len(hit), len(items), sha(",".join(items)), bool(hit)))
    found = rows(Q.document_benchmark_hits(spark, tables), {
        "doc_id": "bigint", "n_words": "bigint", "n_hit": "bigint", "n_items": "bigint", "items_sha256": "string",
        "contaminated": "boolean"})
    assert found == sorted(wanted) and any(w[-1] for w in wanted)


def test_exact_copies(spark, tables, texts):
    groups = {}
    for doc, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    wanted = sorted((doc, min(g)[1], len(g), sha(t)) for t, g in groups.items() for _, doc in g)
    found = Q.document_exact_copies(spark, tables)
    assert rows(found, {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "text_sha256": "string"}) == wanted
    assert found.where("kept").count() == len(groups)


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_plain_personal_data(spark, tables, texts):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    wanted = sorted((doc, sha(",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, good) in kinds.items()
                                       for m in re.finditer(pattern, text or "") if good(m[0])))) for doc, text in texts)
    assert rows(Q.document_personal_data(spark, tables), {"doc_id": "bigint", "base_sha256": "string"}) == wanted
    assert len({w[1] for w in wanted}) > 5


def test_packed_pieces_cover_every_document(spark, tables, texts):
    found = rows(Q.packed_documents(spark, tables), {
        "doc_id": "bigint", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "doc_tokens": "bigint",
        "sequence_id": "bigint", "offset": "bigint"})
    assert sum(r[2] for r in found) == sum(r[4] for r in found if r[1] == 0)
    assert sum(r[1] == 0 for r in found) == len(texts) and max(r[2] + r[6] for r in found) <= 4096


def test_languages_copies_and_vectors(spark, tables, texts):
    found = rows(Q.document_languages(spark, tables), {
        "doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"})
    assert [(r[0], r[1]) for r in found] == sorted((doc, zlib.crc32(str(doc).encode()) % 4 == 2) for doc, _ in texts)
    near = rows(Q.document_near_copies(spark, tables), {"doc_id": "bigint", "fingerprint": "string", "component_id": "bigint"})
    assert all(re.fullmatch("[0-9a-f]{16}", r[1]) and r[2] <= r[0] for r in near) and len(near) == len(texts)
    vectors = rows(Q.near_embeddings(spark, tables), {
        "vec_id": "bigint", "n_links": "bigint", "component_id": "bigint", "kept": "boolean"})
    assert all(r[3] == (r[0] == r[2]) for r in vectors) and vectors
