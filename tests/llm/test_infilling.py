"""Fill-in-the-middle samples against a direct version that matches units one by one."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from cityblotter.llm.infilling import restored, with_infilling
from cityblotter.llm.queries import infilling_samples

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _sample(doc, text):
    text = text or ""
    units = [u.end() for u in UNIT.finditer(text)]
    n = len(units)
    digest = hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    a, b = [0, *units][a], [0, *units][b]
    before, middle, after = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 80:
        return n, "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return n, "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def _texts():
    """Invented texts of many lengths over white space, control characters, and one- to four-byte characters."""
    random.seed(5)
    signs = " \t\n\r\x0b\x0c\x00\x08\x0e\x1f\x7f!abé  漢😀Ġ"
    texts = ["".join(random.choices(signs, k=random.randrange(40))) for _ in range(600)]
    texts += ["word " * 50_000, "a" * 70_001, " " * 33, "tail \n", "has <P> inside", "<P", "S>", "one", *["twice over"] * 2]
    return [None, "", *texts]


def test_samples_equal_a_direct_version_and_give_the_text_back(spark):
    rows = [(i, t, i) for i, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form long")  # a column named like a new one
    out = with_infilling(docs).withColumn("again", restored(F.col("infilling"), F.col("form"))).collect()
    got = {r.doc_id: (r.units, r.form, r.prefix_chars, r.middle_chars, r.infilling) for r in out}
    assert got == {i: _sample(i, t) for i, t, _ in rows}
    assert {r.doc_id: r.again for r in out} == {i: t or "" for i, t, _ in rows}
    assert {r.form for r in out} == {"plain", "psm", "spm"}


def test_infilling_of_an_empty_table_and_of_null_ids(spark):
    schema = "doc_id long, text string"
    assert with_infilling(spark.createDataFrame([], schema)).count() == 0
    rows = with_infilling(spark.createDataFrame([(None, "some words"), (None, "some words")], schema)).collect()
    assert rows[0] == rows[1]


def test_stored_documents_give_whole_samples_and_each_text_is_sent_once(spark, tmp_path):
    rows = [*enumerate(_texts()), (None, "no id"), (7, "an id that comes twice"), (7, "an id that comes twice")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    samples = [(i, text, _sample("" if i is None else i, text)) for i, text in rows]
    wanted = sorted(((str(i), *sample[:4], digest(sample[4]), digest(text)) for i, text, sample in samples), key=repr)
    found = infilling_samples(spark, str(tmp_path))
    assert sorted(((str(r[0]), *r[1:]) for r in found.collect()), key=repr) == wanted
    plan = found._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "MapInArrow":
        plan = plan.children().head()
    sent = plan.children().head().schema().fieldNames()
    assert list(sent) == ["doc_id", "infilling_text", "infilling_draws"]
