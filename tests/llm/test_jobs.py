"""The results of the text jobs, digests included, against plain re-computations of whole texts."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from adlens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Made-up pieces of credentials; put together at random they are near misses as often as hits.
PIECES = ["password", "Passwd", "SECRET", "token", "api_key", "ApiKey", "=", ": ", '"', "' ", " ", "\n", "abc", "hunter2x", "0123456789abcdef",
          "deadbeef", "AKIA", "ABCDEFGH12345678", "é", "x.y/z", "\U0001F600"]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    rng = random.Random(4)
    more = [(1_000 + i, "".join(rng.choices(PIECES, k=rng.randrange(1, 40))), rng.choice(["a", "b", None]), "clash", i) for i in range(150)]
    path = str(tmp_path_factory.mktemp("text-jobs"))
    odd_docs.unionByName(spark.createDataFrame(more, odd_docs.schema)).write.parquet(path + "/documents.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(folder + "/documents.parquet").collect()}


def test_secrets_equal_a_plain_search(spark, folder, texts):
    got = {r.doc_id: r for r in jobs.document_secrets(spark, folder).collect()}
    assert got.keys() == texts.keys()
    totals = Counter()
    for doc_id, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        counts = Counter(kind for _, _, kind, _ in spans)
        totals += counts
        row = got[doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))
    assert min(totals[k] for k in ("assign", "access", "hex")) > 5


def test_page_verdicts_equal_a_search_of_all_rules(spark, tmp_path):
    rng = random.Random(6)
    hosts = ["example.com", "www.example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "shop.net", "net", "example.org", "com", ""]
    urls = [None, "", "no scheme/en/", "://", "https://x.com://en/"] + [
        rng.choice(["http://", "https://", "//"]) + rng.choice(hosts) + rng.choice(["", "/", "/en", "/en/", "/en/a", "/EN/", "/es/x", "/fr/", "?/en/", "#/es/"])
        + rng.choice(["", "?q=1", "#top", "/b"]) for _ in range(300)]
    rows = [(i, u) for i, u in enumerate(urls)] + [(0, None), (7, urls[7])]  # two rows occur again
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, url in rows:
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host):])[0]
        host = host.translate(LOWER)
        fitting = []
        for verdict, rule in jobs.URL_RULES:
            own, slash, start = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
                fitting.append((len(rule), rule, verdict))
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        expected.append((page_id, host, path, rule, verdict))
    got = [tuple(r) for r in jobs.page_verdicts(spark, str(tmp_path)).collect()]
    assert Counter(got) == Counter(expected)
    assert len({rule for *_, rule, _ in expected}) == len(jobs.URL_RULES) + 1


def test_packed_pieces_carry_the_digest_of_their_tokens(spark, folder, texts, tokenizer):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    expected = {}
    for doc_id, text in texts.items():
        ids = encoder.encode(text, add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = np.array(ids[start:start + 2048], "<u4")
            expected[doc_id, piece] = (start, len(own), zlib.crc32(own.tobytes()))
    rows = jobs.packed_sequences(spark, folder).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)  # no fewer could hold them


def test_digests_of_what_repeats_leave(spark, folder, texts):
    places = Counter(t[p:p + 400] for t in map(str.encode, texts.values()) for p in range(len(t) - 399))
    got = {r.doc_id: r for r in jobs.without_repeated_bytes(spark, folder).collect()}
    for doc_id, text in texts.items():
        data = text.encode()
        gone = np.zeros(len(data) + 2, bool)
        for p in range(len(data) - 399):
            if places[data[p:p + 400]] > 1:
                gone[p + 1:p + 401] = True
        runs = int((gone[1:] & ~gone[:-1]).sum())
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(data), int(gone.sum()), runs, sha(kept))

    seen, later = set(), {r.doc_id: r for r in jobs.without_later_passages(spark, folder).collect()}
    for doc_id, text in sorted(texts.items()):
        words, gone = WORD.findall(text), set()
        for p in range(len(words) - 19):
            window = tuple(words[p:p + 20])
            gone |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(later[doc_id])[1:] == (len(words), len(gone), sha(kept))


def test_one_of_each_group_of_similar_documents_is_kept(spark, folder, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    component = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {tuple(r) for r in jobs.similar_documents(spark, folder).collect()}
    assert got == {(i, len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_the_mix_takes_whole_documents_up_to_its_targets(spark, folder, texts):
    rows = jobs.source_mix(spark, folder).collect()
    sources = {r.doc_id: r.source for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        size[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert all(r.source_size == size[sources[r.doc_id]] for r in rows)
    largest = max(r.size for r in rows)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
