import hashlib
import random
import re

from graphweave.llm import personal_data

KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: luhn(re.sub("[ -]", "", v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub(r"\D", "", v)) <= 15),
}


def luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return 13 <= len(digits) <= 19 and total % 10 == 0


def spans_by_hand(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in KINDS.items()
            for m in re.finditer(pattern, text or "", re.ASCII) if valid(m.group())]


def spans_of(found, base_only=False):
    return {r[0]: [(personal_data.KINDS[s["kind"]], s["start"], s["end"]) for s in r[1]
                   if not base_only or s["kind"] < 4]
            for r in found.select("document.doc_id", "spans").collect()}


def test_patterns_equal_plain_python_on_random_signs(spark):
    # Made-up strings of the signs that addresses and numbers consist of.
    rng = random.Random(3)
    signs = ["a", "b.", "@", "-", "_", " ", ".", "+", "1", "25", "255", "0", "4111", "1111", "é",
             "😀", "(", ")", "x@y.z", "1.2.3.4", "4111 1111 1111 1111", "\n", "+1 (555) 555-0100"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(4000)]
    texts += [None, "", "5" * 13, "0" * 19, "0" * 20, "1.2.3.4.5.6.7.8", "a@b.c_d@e.f",
              "00001.2.3.4 256.1.1.1 99999999999999999999.1.1.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = spans_of(personal_data.find_personal_data(docs), base_only=True)
    assert got == {i: spans_by_hand(t) for i, t in enumerate(texts)}


def test_long_runs_take_linear_time(spark):
    runs = ["a" * 400_000, "1" * 400_000, "1." * 200_000, "1 " * 200_000, "+1" * 200_000,
            "+1" + " " * 400_000, "a@" * 200_000]
    docs = spark.createDataFrame(list(enumerate(runs)), "doc_id long, text string")
    found = spans_of(personal_data.find_personal_data(docs))
    assert {i: len(spans) for i, spans in found.items() if spans} == {2: 50_000}


def test_a_name_that_stands_only_beside_an_address_is_found(spark):
    # People and addresses are made up for this test.
    fill = [f"word{i} talks about stones and rivers number{i}" for i in range(200)]
    texts = [f"{fill[i]} ask Quimby at q.b@mail.example today about plans" for i in range(8)]
    texts += [f"{f} and ask at noon about today or plans" for f in fill]
    texts += ["Later QUIMBY's friend met Quimby again", "copied Zorro z@mail.example text"]
    texts += ["copied Zorro z@mail.example text"] * 30  # copies are no evidence
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = {i: [texts[i][s:e] for k, s, e in spans if k == "term"]
             for i, spans in spans_of(personal_data.find_personal_data(docs)).items()}
    assert {i for i, t in terms.items() if t} == {*range(8), 208}
    assert terms[0] == ["Quimby"] and terms[208] == ["Quimby"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(docs).collect()}
    assert clean[3] == f"{fill[3]} ask  at [email] today about plans"
    assert clean[208] == "Later QUIMBY's friend met  again"
    assert clean[50] == texts[50]


def test_odd_rows_clashing_names_and_empty_tables(spark, odd_docs):
    docs = odd_docs.selectExpr("*", "1 AS spans", "2 AS document", "3 AS row", "4 AS text_key")
    assert personal_data.find_personal_data(docs).count() == docs.count()
    clean = personal_data.sanitise(docs)
    assert clean.columns == docs.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()))
    assert personal_data.sanitise(docs.limit(0)).count() == 0


def test_documents_equal_plain_python(spark, small):
    texts = {r["doc_id"]: r["text"] for r in
             spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = personal_data.document_personal_data(spark, small).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = spans_by_hand(texts[r["doc_id"]])
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert r["spans"].startswith(listed)
