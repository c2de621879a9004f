import hashlib
import zlib

import pytest

from casebook.llm import merkle_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)))


def climbed(nodes):
    """The last node of the runs of eight over ``nodes``, and each one's siblings on the way."""
    proofs, owners = ["" for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for x in run:
                for i in owners[x]:
                    proofs[i] += "".join(nodes[y] for y in run if y != x)
        nodes, owners = [sha("".join(nodes[x] for x in run)) for run in runs], [[i for x in run for i in owners[x]] for run in runs]
    return nodes[0], proofs


def expected(rows):
    langs = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r.lang == x), key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))) for x in langs]
    tops = [climbed([leaf(r) for r in g]) for g in groups]
    root, above = climbed([t for t, _ in tops])
    return sorted(
        ((r.doc_id, leaf(r), top, root, sha(proof + above[i])) for i, (g, (top, proofs)) in enumerate(zip(groups, tops)) for r, proof in zip(g, proofs)), key=repr
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9}, {None: 3, "": 1, "b": 70, "é": 8}, {f"l{i}": 1 + i % 3 for i in range(10)}])
def test_manifest_equals_tree_in_plain_python(spark, sizes, tmp_path):
    rows = [(i * 7 % 101, f"Text {i}" if i % 5 else f"text {i}", lang, None if i % 4 else "s", i) for lang, n in sizes.items() for i in range(n)]
    rows += rows[:1] + ([(None, None, "b", None, None)] if "b" in sizes else [])
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.withColumn("leaf", table.text).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle_manifest.manifest_check_job(spark, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found), key=repr) == expected(table.collect())
    capitals = {leaf(r) for r in table.collect() if r.text and r.text[0] == "T" and zlib.crc32(str(r.doc_id).encode()) % 3 == 0}
    assert {r.leaf for r in found if not r.verified} == capitals
    assert all((r.folded_root == r.root) == r.verified for r in found)
