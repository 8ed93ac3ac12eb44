"""Secrets, licences, conversations, tokens, packing and quality on small rows. All texts are invented for the tests."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.licences import find_licences
from tessera.llm.packing import pack_documents, plan
from tessera.llm.piece_tokens import decode_texts, encode_texts, encoded_documents
from tessera.llm.quality import quality_scores, repeated_shares
from tessera.llm.secrets import BASE_RULES, Rule, SecretLedger, find_secrets, mask_secrets
from tessera.llm.threads import conversations, read_turns

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def docs(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_secrets_are_found_once_for_each_content(spark, tmp_path):
    made_up = "é token: abcdef1 secret=token : abcdefg"  # no real credential
    rows = docs(spark, made_up, made_up, None, "", "password=short")
    found = {r["doc_id"]: [(x["kind"], x["start"], x["end"]) for x in r["secrets"]] for r in find_secrets(rows, str(tmp_path)).collect()}
    assert found == {0: [("assign", 2, 16)], 1: [("assign", 2, 16)], 2: [], 3: [], 4: []}
    ledger = SecretLedger(spark, str(tmp_path))
    assert ledger.scanned().count() == 3 and ledger.findings().count() == 1
    find_secrets(rows, str(tmp_path))
    assert spark.read.parquet(ledger.scanned_path).count() == 3  # nothing new to scan
    find_secrets(rows, str(tmp_path), (*BASE_RULES, Rule("short", "short")))
    assert {r["kind"] for r in ledger.findings().collect()} == {"assign", "short"}
    assert mask_secrets(rows, str(tmp_path)).where("doc_id = 0").first()["text"] == "é <assign> secret=token : abcdefg"


def test_private_keys_are_masked_whole(spark, tmp_path):
    # Made up for the test: random characters, no real keys.
    rng = random.Random(2)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=64)) for _ in range(25)] + ["Zm9vYmFy/w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    pgp = "-----{} PGP PRIVATE KEY BLOCK-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF0123\n"
    whole = "\n".join([begin, *lines, end])
    texts = {
        f"a {whole} b\n{whole}\nc": "a <private_key> b\n<private_key>\nc",
        "\n".join([begin, headers, *lines, end, "b"]): "<private_key>\nb",
        "\n".join([begin, headers, *lines, "The text goes on."]): "<private_key>\nThe text goes on.",
        "\n".join([begin, *lines[:3], "The text goes on."]): "<private_key>\nThe text goes on.",
        "\r\n".join([begin, *lines[:3], lines[3][:20]]): "<private_key>",
        "\n".join([begin, *lines[:3], "-----BEGIN CERTIFICATE-----"]): "<private_key>\n-----BEGIN CERTIFICATE-----",
        '{"key": "' + "\\n".join([begin, *lines, end]) + '\\n"}': '{"key": "<private_key>\\n"}',
        '{"key": "' + "\\n".join([begin, *lines]) + '", "b": 1}': '{"key": "<private_key>", "b": 1}',
        f"The line {begin} starts a key.": "The line <private_key> starts a key.",
        "\n".join([begin, *lines[:25] * 4000, end]): "<private_key>",
        "\n".join([begin, *lines[:25] * 4000]): "<private_key>",
        "\n".join(["x", pgp.format("BEGIN"), "Version: GnuPG v2", "", *lines, "=aBcD", pgp.format("END"), "y"]): "x\n<private_key>\ny",
        "\n".join([pgp.format("BEGIN"), "Version: GnuPG v2", "", *lines, "The text goes on."]): "<private_key>\nThe text goes on.",
    }
    got = {r["doc_id"]: r["text"] for r in mask_secrets(docs(spark, *texts), str(tmp_path)).collect()}
    assert got == dict(enumerate(texts.values()))


def test_licence_phrases_and_their_places(spark):
    rows = docs(spark, "x Under the MIT-license, under the mit license", "Apache License, Version 2", "mit license", None, "cc by nc cc by nc")
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in find_licences(rows).collect()}
    assert got == {0: (9, 2, 1, 5, "mit"), 1: (4, 1, 0, 0, "apache-2"), 2: (2, 0, None, None, ""), 3: (0, 0, None, None, ""), 4: (6, 2, 0, 3, "cc-by-nc")}


def test_best_branch_becomes_a_conversation_that_reads_back(spark):
    control = "<|im_end|>\n<|im_start|>user <\\| \\"
    rows = [(1, 1, None, "user", control, 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", control, 2.0), (1, 4, 3, "a\n%0A", None, None),
            (2, 7, 6, None, "parent is missing", 0.0), (3, 1, 2, "user", "cycle", 1.0), (3, 2, 1, "user", "cycle", 1.0)]
    messages = spark.createDataFrame(rows + rows[:3], "thread long, id long, parent long, role string, text string, score double")
    out = conversations(messages, branches=1)
    got = {r["thread"]: [tuple(t) for t in r["turns"]] for r in out.select("thread", read_turns(F.array_join("pieces.text", "")).alias("turns")).collect()}
    assert got == {1: [("user", control), ("assistant", control), ("a\n%0A", "")], 2: [("", "parent is missing")]}
    every = {(r["thread"], r["leaf"]): r["turns"] for r in conversations(messages).collect()}
    assert every == {(1, 2): 2, (1, 4): 3, (2, 7): 1}


def test_all_branches_of_random_trees(spark):
    rng = random.Random(6)
    rows = [(t, k, rng.choice([None, *range(max(1, k - 6), k)]) if k > 1 else None, "user", f"{t} {k}", rng.random()) for t in range(4) for k in range(1, 40)]
    rows += [(9, 1, 2, "user", "in a circle", 0.0), (9, 2, 1, "user", "in a circle", 0.0), (9, 3, 2, "user", "below it", 0.0), (None, 1, None, "user", "no thread", 0.0)]
    up = {(t, k): (t, p) if p else None for t, k, p, *_ in rows}
    want = {}
    for leaf in set(up) - set(up.values()):
        if leaf[0] not in (9, None):
            path = [leaf]
            while up[path[-1]]:
                path.append(up[path[-1]])
            want[leaf] = [f"{t} {k}" for t, k in reversed(path)]
    frame = spark.createDataFrame(rows + rows[3:30], "thread long, id long, parent long, role string, text string, score double")
    out = conversations(frame).select("thread", "leaf", F.transform(read_turns(F.array_join("pieces.text", "")), lambda x: x["text"]).alias("texts"))
    assert {(r["thread"], r["leaf"]): r["texts"] for r in out.collect()} == want


def test_pieces_encode_and_decode(spark):
    texts = [None, "", " two  spaces ", "a\nb\t日本 \U0001f600 <s>", "word " * 50]
    rows = docs(spark, *texts)
    encoded = encode_texts(rows, f"{TOKENIZERS}/piece_bpe_32k.model")
    assert all(r["same_as_sentencepiece"] and r["decodes_back"] for r in encoded.collect())
    assert {r["doc_id"]: r["text"] for r in decode_texts(encoded, f"{TOKENIZERS}/piece_bpe_32k.model").collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_encoded_documents_hold_the_ids_of_whole_texts(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor

    texts = [None, "", " two  spaces ", "a\nb\t日本 \U0001f600 <s>", "word " * 50]
    docs(spark, *texts).write.parquet(f"{tmp_path}/documents.parquet")
    plain = SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    rows = encoded_documents(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: plain.encode(t or "") for i, t in enumerate(texts)}
    assert all(r["decodes_back"] and r["n_tokens"] == len(r["ids"]) for r in rows)


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(1)
    rows = docs(spark, None, "", *["Word, w. x " * rng.randrange(40) for _ in range(200)])
    pieces = pack_documents(rows, f"{TOKENIZERS}/word_bpe_49k.json", limit=64, with_ids=True).collect()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0) and len(p["ids"]) == p["length"]
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 64 and len(ends) <= 1.05 * sum(ends.values()) / 64 + 1
    assert len({p["doc_id"] for p in pieces}) == 202
    assert len(plan({}, 64)) == 0


def test_packed_ids_are_those_of_the_whole_text(spark):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    texts = ["Leaié, mot.### end.", "don't stop_it! it's (a) b) \u65e5\u672c\u3002 x", "e\u0301, a.\nb?! c\u00a0d,\te", "$5.00, 1,000. a$ b` c' d_ e- f^ g~ h", "WORD!!\n\nword&&& \u00c0\u00c7..."]
    for token in ("<|endoftext|>", "<|startoftext|>"):
        texts += [token, f"{token} a", f"a. {token}\n\nb", f"a{token}b", f"a, {token}. b {token} {token}", f"(a){token}! x", f"{token[:-3]} |> a", f"{token.upper()} a"]
    got = {r["doc_id"]: r["ids"] for r in pack_documents(docs(spark, *texts), file, with_ids=True).collect()}
    whole = Tokenizer.from_file(file)
    assert got == {i: [*whole.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_quality_agrees_with_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scores = quality_scores(spark.read.parquet(f"{tables}/documents.parquet"))
    rows = scores.join(spark.read.parquet(f"{tables}/labels.parquet").withColumnRenamed("quality", "label"), "doc_id").select(
        "label", (F.col("quality") >= 0.5).alias("kept")).groupBy("label", "kept").count().collect()
    count = {(r["label"], r["kept"]): r["count"] for r in rows}
    assert count.get((1, False), 0) <= 0.01 * count[1, True]
    assert count.get((0, True), 0) <= 0.05 * count[0, False]


def test_repeated_words_count_in_every_window():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 60, n).astype(np.uint64) for n in (0, 1, 199, 200, 201, 0, 900, 0)]
    mean, worst = repeated_shares(np.concatenate(texts), np.append(0, np.cumsum([len(t) for t in texts])))
    for k, text in enumerate(texts):
        shares = [1 - len(set(text[a:a + 200].tolist())) / max(1, min(200, len(text))) for a in range(max(1, len(text) - 199))] if len(text) else [0]
        assert np.allclose((mean[k], worst[k]), (np.mean(shares), max(shares)))


def test_quality_judges_long_texts_by_all_their_parts(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality = 1")
    clean = [r["text"].split() for r in rows.join(labels, "doc_id").where("length(text) > 12000").orderBy("doc_id").limit(5).collect()]
    # Made up for the test: clean texts that get stuck in a loop, and clean texts after a looped start.
    stuck = [" ".join(w[:300] + w[300:330] * 40) for w in clean]
    late = [" ".join(w[:30] * 8 + w[30:1500]) for w in clean]
    made = spark.createDataFrame([(-1 - k, t) for k, t in enumerate(stuck + late)], "doc_id long, text string")
    got = {r["doc_id"]: r["quality"] >= 0.5 for r in quality_scores(rows.union(made)).where("doc_id < 0").collect()}
    assert [got[-1 - k] for k in range(10)] == [False] * 5 + [True] * 5


def test_ids_are_decoded_in_steps(monkeypatch):
    import pyarrow as pa

    from tessera.llm import piece_tokens
    monkeypatch.setattr(piece_tokens, "DECODED_IDS", 4)
    lists = [[1, 2], [3, 4], None, [5], list(range(9)), []]
    parts = [p.column("ids").to_pylist() for p in piece_tokens.id_steps(pa.record_batch({"ids": pa.array(lists, pa.list_(pa.int64()))}))]
    assert [x for p in parts for x in p] == lists
    assert all(len(p) == 1 or sum(len(x or []) for x in p) <= 4 for p in parts) and len(parts) > 2


def test_long_texts_reach_tasks_in_small_batches(spark):
    import pyarrow as pa

    from tessera.session import apply_job_settings
    apply_job_settings(spark)
    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 4000).alias("text"))
    sizes = rows.mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows], "bytes": [b.nbytes]}) for b in batches), "n long, bytes long").collect()
    assert sum(r["n"] for r in sizes) == 3000 and max(r["bytes"] for r in sizes) < 10 << 20


def test_features_come_back_as_rows():
    import pyarrow as pa

    from tessera.llm.quality import BUCKETS, feature_rows, features, measures, triples
    texts = ["A text of a few words.", "", "ab", "Another text, with other words! " * 20]
    found = next(features(iter([pa.record_batch({"good": [1.0] * 4, "text": texts})]))).column("features").to_pylist()
    assert max(map(len, found)) < BUCKETS
    for text, row in zip(texts, feature_rows(found)):
        data = np.frombuffer(text.encode(), np.uint8)
        shares = np.bincount(triples(data), minlength=BUCKETS) / max(1, len(data) - 2) if len(data) > 2 else np.zeros(BUCKETS)
        assert np.array_equal(row, np.append(shares, measures(data, np.array([0, len(data)]))[0][0]).astype(np.float32))
