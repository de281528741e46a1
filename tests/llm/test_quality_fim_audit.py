"""Quality rules, fill-in-middle texts and the filter audit, against plain re-computations of whole texts."""

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.llm import fill_in_middle, filter_audit, jobs, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    """A data folder of invented documents: those of ``odd_docs`` and texts with lines, signs, marks and copies."""
    prose = " ".join(f"the w{i} of" for i in range(90))
    texts = ["a b c d e f g h " * 5, "one two\n\none two\n \none two\nthree", "# * $ % & | < > " + prose, prose.upper(), "word " * 300,
             "x <P> y", "a\x0bb\x0cc\rd\te ", "  lead", "é ü ö \U0001F600 end\n", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 1 2 3 4 5 6 7 8", prose, prose, prose + " ",
             "　 ideographic line", "<", "tail   "]
    more = spark.createDataFrame([(1000 + i, t, ["a", "b"][i % 2], "clash", i) for i, t in enumerate(texts)], odd_docs.schema)
    path = str(tmp_path_factory.mktemp("texts"))
    odd_docs.unionByName(more).write.parquet(path + "/documents.parquet")
    labels = [(i, q, t) for i, q, t in zip([1, 4, 7, 16, 19, 1003, 1004, 1010, 1011, 1011, 5555], [1, 0, 1, 1, None, 1, 0, 1, 0, 1, 1], [0, 1, 1, None, 1, 1, 0, 1, 1, 0, 1])]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(path + "/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: (r.text or "", r.source or "") for r in spark.read.parquet(folder + "/documents.parquet").collect()}


def test_text_quality_equals_a_plain_count(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.text_quality(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc_id, (text, _) in texts.items():
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)), text[:50]
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rules_run_without_python_and_keep_other_columns(spark, odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("words", "n_words")
    judged = quality_rules.judge_texts(docs)
    assert judged.columns == ["doc_id", "text", "source", "start", *quality_rules.measures(docs["text"]), "failed"]
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange") == docs._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert quality_rules.judge_texts(no_docs).count() == 0


def test_middles_equal_a_plain_cut_and_restore_every_text(spark, folder, texts):
    forms = Counter()
    for r in jobs.middles_to_fill(spark, folder).collect():
        text = texts[r.doc_id][0]
        ends = [0] + [m.end() for m in TOKEN.finditer(text)]
        digest = _sha(f"42:{r.doc_id}")
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted((h[0] % len(ends), h[1] % len(ends)))
        prefix, middle, suffix = text[:ends[low]], text[ends[low]:ends[high]], text[ends[high]:]
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(ends) - 1, form, *lengths)
        assert (r.output_sha256, r.restored_sha256) == (_sha(output), _sha(text))
        forms[form] += 1
    assert len(forms) == 3


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "bc", " ", "\n", "é", "\U0001F600", " ", "  ", "word"]), max_size=30), st.lists(st.integers(0, 60), max_size=8),
       st.integers(0, 1000), st.integers(0, 1000))
def test_cuts_do_not_depend_on_the_chunks(pieces, at, first, second):
    text = "".join(pieces)
    data = text.encode()
    edges = sorted({0, len(data), *(a for a in at if a < len(data))})
    ends = [0] + [m.end() for m in TOKEN.finditer(text)]
    low, high = sorted((first % len(ends), second % len(ends)))
    got = fill_in_middle.cut_text([data[a:b] for a, b in zip(edges, edges[1:])], fill_in_middle.ChunkMemo(600), first, second)
    assert got == (len(ends) - 1, ends[low], ends[high] - ends[low])


def test_shared_passages_share_chunks():
    rng = np.random.default_rng(3)
    shared, a, b = (rng.integers(97, 123, n, np.uint8) for n in (20_000, 777, 1234))

    def chunks(data):
        edges = [0, *fill_in_middle.chunk_ends(data).tolist(), len(data)]
        return {data[i:j].tobytes() for i, j in zip(edges, edges[1:])}

    one, two = chunks(np.concatenate([a, shared])), chunks(np.concatenate([b, shared]))
    assert len(one & two) > 0.9 * min(len(one), len(two)) - 10


def test_middles_of_nothing_and_of_clashing_columns(spark, odd_docs, no_docs):
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0
    docs = fill_in_middle.fill_in_middle(odd_docs.withColumnRenamed("words", "form").unionByName(odd_docs.withColumnRenamed("words", "form").limit(2)))
    assert docs.columns == ["doc_id", "text", "source", "start", "n_tokens", "form", "prefix_chars", "middle_chars", "rearranged"]
    assert docs.count() == odd_docs.count() + 2
    assert {r.form for r in docs.select("form").collect()} <= {"plain", "psm", "spm"}


def test_filter_audit_equals_running_every_order(spark, folder, texts):
    labels = spark.read.parquet(folder + "/labels.parquet").collect()
    good, toxic = {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1}
    first = {}
    for doc_id in sorted(texts):
        first.setdefault(texts[doc_id][0], doc_id)

    def fails(doc_id):
        text, words = texts[doc_id][0], WORD.findall(texts[doc_id][0])
        checks = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), first[text] < doc_id)
        return {f for f, failed in zip("ABCDE", checks) if failed}

    expected, totals = {}, Counter()
    for part in {s for _, s in texts.values()}:
        failing = {d: fails(d) for d, (_, s) in texts.items() if s == part}
        for order in permutations("ABCDE"):
            left = set(failing)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in failing[d]}
                left -= gone
                totals[part, f] += len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), sum(f in x for x in failing.values()) - len(gone),
                                                        sum(x == {f} for x in failing.values()), len(gone & good), len(gone & toxic))
    rows = jobs.filter_interactions(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert tuple(r)[3:] == (*expected[tuple(r)[:3]], totals[r.part, r.filter_order[r.step - 1]])


def test_filter_audit_of_nothing_and_of_repeated_ids(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(no_docs, labels).count() == 0
    docs = spark.createDataFrame([(1, "a|b", "s"), (1, "a|b", "s"), (2, "a|b", "s"), (None, "a", "s"), (2, None, None)], "doc_id long, text string, source string")
    rows = filter_audit.audit_filters(docs, labels).where("filter_order = 'DEABC'").orderBy("part", "step").collect()
    assert [(r.part, r.kept, r.removed, r.redundant) for r in rows[:2] + rows[5:7]] == [("", 1, 0, 0), ("", 1, 0, 0), ("s", 0, 2, 0), ("s", 0, 0, 1)]


@given(st.lists(st.sets(st.integers(0, 60)), min_size=1, max_size=4), st.sets(st.integers(0, 60)))
def test_union_sizes_equal_set_unions(lists, marked):
    postings = [np.array(sorted(x), np.int64) for x in lists]
    sizes = filter_audit.union_sizes(postings, [np.array(sorted(marked), np.int64)])
    for chosen, (size, held) in enumerate(sizes.tolist()):
        union = set().union(*(x for i, x in enumerate(lists) if chosen >> i & 1))
        assert (size, held) == (len(union), len(union & marked))
