"""Archives of other writers, token files against the plain tokenizer, and how both are read back in parallel."""

import gzip
import json
import os
import zipfile
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topicweave.llm import sampled_segmentation, token_files, web_archive
from topicweave.session import run_folder


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up archive: two WARC members, a compressed index in the order of the URLs, numbers as text."""
    lines, bodies = [], {}
    for k, member in enumerate(("a.warc.gz", "b.warc.gz")):
        body = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")
        for n in range(3):
            record = (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{k}{n}>\r\nWARC-Target-URI: http://{k}/{n}\r\n"
                      f"Content-Type: application/http; msgtype=response\r\nContent-Length: {20 + n}\r\n\r\n"
                      f"HTTP/1.1 200 OK\r\n\r\n{'x' * (n + 1)}\r\n\r\n").encode()
            packed = gzip.compress(record)
            lines.append(f"{9 - n},{k} 2020 " + json.dumps({"offset": str(len(body)), "length": str(len(packed)), "filename": member}))
            body += packed
        bodies[member] = body
    with zipfile.ZipFile(tmp_path / "x.wacz", "w") as archive:
        for name, body in bodies.items():
            archive.writestr(f"archive/{name}", body)
        archive.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(sorted(lines)).encode()))
    archives = spark.createDataFrame([(f"file://{tmp_path}/x.wacz",)], "path string")
    got = web_archive.read_archives(archives).collect()
    assert sorted((r.url, r.payload_bytes) for r in got) == [(f"http://{k}/{n}", n + 1) for k in (0, 1) for n in range(3)]


def test_token_files_hold_what_the_tokenizer_gives(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two words, and more.", "", None, "日本 😀 naïve", "x" * 5000, "it's 5% <|endoftext|>", "Two words, and more."] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("x")).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # for more than one file
    files = token_files.write_token_files(docs, run_folder(spark, "token-test"), path, length=64)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    read = token_files.read_token_files(files)
    assert read.rdd.getNumPartitions() == files.count() > 1
    plain, start = Tokenizer.from_file(path), 0
    for row, text in zip(sorted(read.collect(), key=lambda r: r.doc_id), texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, crc32(row.ids)) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(
        docs.limit(0), run_folder(spark, "token-test"), path)).count() == 0


def test_segmentations_decode_to_the_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["two  words\n", "", None, "日本 😀", "word " * 20_000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").withColumn("sample", F.lit("x"))
    drawn = sampled_segmentation.sample_segmentations(docs, path, k=3)
    read = sampled_segmentation.decode_segmentations(drawn, path).collect()
    assert all(r.text == ("no id" if r.doc_id is None else texts[r.doc_id] or "") for r in read)
    assert len({(r.doc_id, tuple(r.ids)) for r in read}) == len(read) == 3 * 3 + 3  # only bytes spell the third text
    assert sampled_segmentation.sample_segmentations(docs.limit(0), path).count() == 0
