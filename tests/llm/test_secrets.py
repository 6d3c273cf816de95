import hashlib
import re

from pyspark.sql import functions as F

from codshield.llm import queries, secrets
from tests.llm.samples import ODD_TEXTS, documents

# All credentials below are made up for the tests.
ACCESS = "AKIA" + "Q7" * 8
KEY = "wJalrXUtnFEMIK7MDENGbPxRfiCYzzEXAMPLEKEY"
BASE = {"assign": re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}


def plain_spans(text):
    long_enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(BASE.items()) for m in p.finditer(text or "") if long_enough[kind](m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def scanned(docs, **options):
    names = secrets.KINDS
    return [(r.doc_id, [(names[s.place], s.start, s.end) for s in r.strong_spans], [(names[s.place], s.start, s.end) for s in r.secret_spans])
            for r in secrets.scan_secrets(docs, **options).collect()]


def test_strong_spans_equal_plain_search(spark):
    texts = [*ODD_TEXTS, "token:token:abcdefgh", "é🙂 PassWord = 'hunter22' api-key=x apikey:abcdef", f"{ACCESS}{ACCESS} AKIAAKIA{'X' * 15}",
             "password=" + "0123456789abcdef" * 2, "secret: abc token=abcdef;secret='a' secret=\"abcdefg\"", f"token={ACCESS}",
             "passwd \"= z", " ".join(f"{i:032x}" for i in range(1200)), "API_KEY  :  ======", "ſecret=abcdefgh"]
    found = scanned(documents(spark, texts))
    assert len(found) == len(texts)
    for i, strong, every in found:
        assert strong == plain_spans(texts[i]), texts[i][:80]
        assert set(strong) <= set(every)


def test_weak_parts_need_a_complement_in_reach(spark):
    far = " word" * 100
    texts = [f"id {ACCESS} key {KEY}", f"key {KEY}", f"id {ACCESS}{far} key {KEY}", "see https://db.example.org/login",
             "https://db.example.org/login password=hunter22", f"https://db.example.org {KEY}", f"{KEY}{far} {KEY} {ACCESS}"]
    kinds = {i: [k for k, _, _ in every] for i, _, every in scanned(documents(spark, texts))}
    assert kinds == {0: ["access", "key"], 1: [], 2: ["access"], 3: [], 4: ["endpoint", "assign"], 5: [], 6: ["key", "access"]}


def test_key_right_after_an_equals_sign(spark):
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nexport AWS_SECRET_ACCESS_KEY={KEY}\n"
    docs = documents(spark, [text, f"AWS_SECRET_ACCESS_KEY={KEY}", f"{ACCESS} {KEY}="])
    at = text.index(KEY)
    found = {i: [x for x in every if x[0] == "key"] for i, _, every in scanned(docs)}
    assert found == {0: [("key", at, at + 40)], 1: [], 2: []}
    clean = secrets.scan_secrets(docs.filter("doc_id = 0")).select(secrets.redact(F.col("text"), F.col("secret_spans"))).first()[0]
    assert clean == "AWS_ACCESS_KEY_ID=[SECRET]\nexport AWS_SECRET_ACCESS_KEY=[SECRET]\n"


def test_links_equal_comparison_of_all_parts(spark):
    texts = [" ".join([KEY, "word " * (i % 7), ACCESS, "word " * (i * 13 % 90), "ftp://h.example", "word " * (i * 31 % 80), KEY]) for i in range(40)]
    for i, strong, every in scanned(documents(spark, texts), reach=100):
        near = lambda start, end: any(s - 100 < end and start <= e + 100 for _, s, e in strong)
        weak = [("key", m.start(), m.end()) for m in re.finditer(KEY, texts[i])] + [("endpoint", m.start(), m.end()) for m in re.finditer("ftp://h.example", texts[i])]
        assert sorted(every) == sorted(strong + [w for w in weak if near(*w[1:])])


def test_long_endpoint_is_linked_by_its_end(spark):
    url = f"https://files.example.org/{'path/' * 200}?id="
    texts = [f"see {url}{ACCESS}&x=1 now", f"{url} {ACCESS}", f"{url}{' word' * 100} {ACCESS}"]
    found = {i: [x for x in every if x[0] == "endpoint"] for i, _, every in scanned(documents(spark, texts))}
    assert found == {0: [("endpoint", 4, len(texts[0]) - 4)], 1: [("endpoint", 0, len(url))], 2: []}


def test_repeated_rows_and_clashing_names(spark):
    docs = documents(spark, [f"{ACCESS} {KEY}"] * 3 + [None], doc_id=[1, 1, None, None], source=["a", "b", "c", None]) \
        .withColumnsRenamed({"lang": "Strong_Spans", "n_chars": "text_key"})
    out = secrets.scan_secrets(docs)
    assert sorted(len(r.secret_spans) for r in out.collect()) == [0, 2, 2, 2] and "text_key" in out.columns
    assert secrets.scan_secrets(documents(spark, [])).count() == 0


def test_redaction(spark):
    texts = [f"é {ACCESS} then token={ACCESS}, and {KEY}.", "clean", None, f"secret={'a1' * 16}"]
    out = secrets.scan_secrets(documents(spark, texts)).select("doc_id", secrets.redact(F.col("text"), F.col("secret_spans")).alias("text"))
    assert [r.text for r in out.orderBy("doc_id").collect()] == ["é [SECRET] then [SECRET], and [SECRET].", "clean", None, "[SECRET]"]


def test_job(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = queries.secret_scan(spark, odd).collect()
    assert len(rows) == len(texts) and sum(r.n_assign + r.n_access for r in rows) > 0
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for k, _, _ in spans) for kind in BASE)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and set(joined.split(",")) - {""} <= set(r.spans.split(","))


def test_redaction_across_parts(spark):
    text = "".join(f"é{n} 🙂 " for n in range(3000))
    spans = [(0, 3), (5, 9), (9, 12), (10, 5000), (8190, 8192), (8192, 8200), (12_288, 12_290), (len(text) - 2, len(text))]
    want, at = "", 0
    for start, end in spans:
        want, at = want + text[at:start] + ("[SECRET]" if start >= at else ""), max(at, end)
    table = spark.createDataFrame([(text, [(s, 0, e) for s, e in spans])], "text string, spans array<struct<start: long, place: int, end: long>>")
    assert table.select(secrets.redact(F.col("text"), F.col("spans"))).first()[0] == want + text[at:]


def test_many_secrets_in_a_long_text(spark):
    text = "\n".join(f"{n:032x}" for n in range(90_000))  # 3 MB of made-up hashes
    out = secrets.scan_secrets(documents(spark, [text])).select(secrets.redact(F.col("text"), F.col("secret_spans"))).first()[0]
    assert out == "\n".join(["[SECRET]"] * 90_000)
