"""Pages, quality model, shards, packing and the pipeline."""

import zlib
from collections import defaultdict

import numpy as np

import corpus_pipeline
from skytally.llm import quality_model
from skytally.llm.html_text import extract_text, visible_text
from skytally.llm.packing import first_fit_decreasing, pack_documents
from skytally.llm.sharding import shard_documents
from tests.llm.conftest import prose


def test_visible_text(spark):
    page = """<html><head><title>no</title><style>p{}</style></head><body><h1>Big <b>news</b></h1>lead
    <p>one<br>two<p style="display: none">no<p>three &amp; four<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>
    <table><tr><th>Name<th>N<tr><td>long name<td>1</table><span hidden>no</span>end<script>var t='</p>'</script>"""
    assert visible_text(page) == (
        "Big news\n\nlead\n\none\ntwo\n\nthree & four\n\n- a\n- b\n  3. x\n  4. y\n\nName       N\nlong name  1\n\nend"
    )
    assert "deep" in visible_text("<div>" * 20_000 + "deep")
    rows = [(1, "u", page), (None, None, None), (2, "u", ""), (1, "u", page)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(len(r["text"]) for r in got) == [0, 0, len(visible_text(page)), len(visible_text(page))]


def test_loose_table_markup_and_form_fields_are_shown():
    row = "<tr><td>a</td></tr>"
    assert visible_text(f"<table><tbody>{row}<tr><form><td>b</td></form></tr></tbody></table>") == "a\nb"
    assert visible_text(f"<table><tbody>stray{row}<tr><td>c<b><td>d</b></tbody></table>") == "stray\na\nc  d"
    assert visible_text("<tr><td>x</td></tr>") == "x"
    assert visible_text(f"one{row}{row}two<p>three</p>{row}") == "one\na\na\ntwo\n\nthree\n\na"
    fields = "<textarea>typed\n  text</textarea><select><option>red<option>blue</select><svg><title>no</title><text>drawn</text></svg>"
    assert visible_text(fields) == "typed\n  text\nred\nblue\ndrawn"


def test_quality_model_on_held_out_rows(spark, odd_documents, no_documents, odd_rows):
    good = [(i, prose(i, 60), *odd_rows[0][2:]) for i in range(150)]
    bad = [(i, " ".join(w + "&&&" for w in prose(i, 60).split()), *odd_rows[0][2:]) for i in range(150, 300)]
    documents = spark.createDataFrame(good + bad, odd_documents.schema)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_model.fit(documents, labels)
    scored = quality_model.score_quality(documents, model).where(quality_model.held_out()).collect()
    assert len(scored) > 60 and np.mean([(r["quality_score"] >= 0.5) == (r["doc_id"] < 150) for r in scored]) > 0.95
    odd = quality_model.score_quality(odd_documents, model).collect()
    assert len(odd) == len(odd_rows) and all(0 <= r["quality_score"] <= 1 for r in odd)
    blank = quality_model.fit(no_documents, labels)
    assert {r["quality_score"] for r in quality_model.score_quality(odd_documents, blank).collect()} == {0.5}


def test_shards_are_even_and_gapless(spark, odd_documents, no_documents, odd_rows):
    # A third of these made-up rows share one text, and some of them the id as well.
    rows = [(i if i % 9 else 0, "same text" if i % 3 == 0 else prose(i, 5 + i % 20), *odd_rows[0][2:]) for i in range(3000)]
    got = shard_documents(spark.createDataFrame(rows, odd_documents.schema), shards=7, range_bytes=4000).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(got) == 3000 and sorted(size) == list(range(7))
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(odd_documents).count() == len(odd_rows)
    assert shard_documents(no_documents).count() == 0


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(2).integers(1, 65, 500)
    bins, offsets = first_fit_decreasing(lengths, 64)
    room, want = [], np.zeros(500, dtype=int)
    for k in np.argsort(-lengths, kind="stable"):
        at = next((b for b, left in enumerate(room) if left >= lengths[k]), len(room))
        if at == len(room):
            room.append(64)
        want[k], room[at] = at, room[at] - lengths[k]
    assert (bins == want).all()
    assert all(offsets[bins == b].min() == 0 for b in set(bins))


def test_packed_ids_are_whole(spark, odd_documents, no_documents, odd_rows, tokenizer):
    """The ids are those of the tokenizer's own library, special tokens and endless blanks included."""
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    spaces = [(500 + i, t, *odd_rows[0][2:]) for i, t in enumerate(["a   b  c \n d ", "  x", "x  ", " \n \n y's 12 ", "  z   <|endoftext|>"])]
    rows = odd_rows + spaces
    want = defaultdict(int)
    for doc_id, text, *_ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for at in range(0, len(ids), 64):
            want[doc_id, at, zlib.crc32(ids[at : at + 64].tobytes())] += 1
    documents = spark.createDataFrame(rows, odd_documents.schema)
    got, used = pack_documents(documents, tokenizer, sequence=64, group_pieces=200).collect(), defaultdict(list)
    for r in got:
        want[r["doc_id"], r["start"], r["ids_crc32"]] -= 1
        used[r["sequence_id"]].append((r["offset"], r["offset"] + r["length"]))
    assert not any(want.values())
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 64 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert sum(r["length"] for r in got) > 0.97 * 64 * len(used)
    assert pack_documents(no_documents, tokenizer).count() == 0


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    good = corpus_pipeline.keep_good_text(spark, docs, odd)
    single = corpus_pipeline.drop_exact_duplicates(spark, docs, odd)
    assert good.columns == single.columns == docs.columns
    assert single.count() == 917 and single.select("doc_id").distinct().count() == 917
    assert 850 < good.count() < 1000


def test_pipeline_from_documents_to_sequences(spark, odd_documents, no_documents, tokenizer, tmp_path):
    """Made-up labels: texts of the even ids are good."""
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(30)], "doc_id long, quality int")
    for name, documents in (("some", odd_documents), ("none", no_documents)):
        documents.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    near = corpus_pipeline.drop_near_duplicates(spark, odd_documents, "")
    mixed = corpus_pipeline.mix(spark, odd_documents, "")
    assert near.columns == mixed.columns == odd_documents.columns
    assert near.where("doc_id in (100, 101, 102, 103, 104)").count() == 1 and near.where("doc_id = 300").count() == 1
    assert mixed.where("text is not null").count() > 0
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some")
    assert 0 < packed.count() and packed.agg({"length": "max"}).first()[0] <= 2048
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
