import hashlib
import zlib

import pytest

from vitalis.llm.jobs import document_manifest
from vitalis.llm.manifest import merkle_manifest, row_hash


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of hashes and the hashes beside each one's path."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, k in zip(paths, at):
            first = k // 8 * 8
            path.append((level[first:k], level[k + 1:first + 8]))
        at = [k // 8 for k in at]
        level = [digest(*level[k:k + 8]) for k in range(0, len(level), 8)]
    return level[0], paths


def folded(node, path):
    for left, right in path:
        node = digest(*left, node, *right)
    return node


def brute_force(rows):
    """Made-up documents (doc_id, text, lang, source, n_chars) -> what the report says about each."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted(r for r in rows if r[2] == lang) for lang in langs]
    leaves = [[leaf(r[0], r[3], r[2], r[4], r[1]) for r in group] for group in groups]
    subroots, paths = zip(*map(tree, leaves))
    root, last = tree(list(subroots))
    out = {}
    for group, own, subroot, proofs, above in zip(groups, leaves, subroots, paths, last):
        for r, node, path in zip(group, own, proofs):
            path = path + above
            text = r[1]
            if zlib.crc32(str(r[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            end = folded(leaf(r[0], r[3], r[2], r[4], text), path)
            out[r[0]] = (node, subroot, root, digest(*(h for left, right in path for h in left + right)), end, end == root)
    return out


def test_report_against_brute_force(spark, tmp_path):
    rows = [(k, None if k % 50 == 7 else f"Text No {k % 90} É", [None, "de", "en", "en", "en", "fr"][k % 6], None if k % 31 == 0 else "web", k % 12)
            for k in range(9500)]
    rows += [(20_000, "", "xx", "", None)]  # a language with one document
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(7).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in document_manifest(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("count", [0, 1, 8, 9])
def test_small_tables(spark, count):
    rows = spark.createDataFrame([(None if k == 3 else k % 5, "g", f"v{k}") for k in range(count)], "id long, root string, v string")
    got = merkle_manifest(rows.withColumn("leaf", row_hash("id", "v")), group="root", key="id").collect()
    assert len(got) == count
    if count:
        order = sorted(got, key=lambda r: (r.id is not None, r.id or 0, r.leaf))
        root, paths = tree([r.leaf for r in order])
        assert {(r.subroot, r.root) for r in got} == {(root, root)}
        assert [[(s.left, s.right) for s in r.proof] for r in order] == [[("".join(a), "".join(b)) for a, b in p] for p in paths]
