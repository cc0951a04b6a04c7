import hashlib
from itertools import groupby

import pytest

from counterflow.llm.merkle import (
    ParentNode,
    TreeShape,
    build_manifest,
    compute_root,
    load_manifest,
    parse_proof,
    proof_siblings,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_nulls_first,
    make_edge_case_documents,
)
from tests.support import rows


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(digests, fanout):
    """Return the Merkle root and each leaf's proof path of (left, right) siblings per level."""
    paths, span = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = [
            digests[start : start + fanout] for start in range(0, len(digests), fanout)
        ]
        for leaf_index, path in enumerate(paths):
            group_index, slot = divmod(leaf_index // span, fanout)
            path.append(
                (
                    "".join(groups[group_index][:slot]),
                    "".join(groups[group_index][slot + 1 :]),
                )
            )
        digests, span = [sha256_hex(*group) for group in groups], span * fanout
    return digests[0], paths


def build_reference_manifest(records, fanout=2):
    """Return the `doc_id`, leaf hash, subroot, root and proof path of each record."""
    leaves = sort_nulls_first(
        [(record[2], record[0], reference_leaf_hash(*record)) for record in records]
    )
    groups = [list(group) for _, group in groupby(leaves, lambda leaf: leaf[0])]
    trees = [
        build_reference_tree([leaf for *_, leaf in group], fanout) for group in groups
    ]
    root, upper_paths = build_reference_tree([subroot for subroot, _ in trees], fanout)
    return [
        (doc_id, leaf, subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(
            groups, trees, upper_paths, strict=True
        )
        for (_, doc_id, leaf), path in zip(group, paths, strict=True)
    ]


def reference_root_from_proof(digest, path):
    for left, right in path:
        digest = sha256_hex(left, digest, right)
    return digest


def table(spark, records):
    return create_documents_df(
        spark, records, ", lang string, source string, n_chars bigint"
    )


def assert_matches_reference(spark, records, shape):
    proofs = build_manifest(table(spark, records), shape=shape).proofs()
    actual = rows(proofs.withColumn("siblings", proof_siblings(proofs.proof)))
    expected = [
        (*row, "".join(map("".join, path)))
        for *row, path in build_reference_manifest(records, shape.fanout)
    ]
    assert sort_nulls_first(
        [(*row, siblings) for *row, _, siblings in actual]
    ) == sort_nulls_first(expected)
    assert all(
        compute_root(leaf, parse_proof(proof)) == root
        for _, leaf, _, root, proof, _ in actual
    )


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(2, 2), TreeShape(3, 1)], ids=str
)
def test_manifest_matches_reference_for_uneven_groups_and_edge_cases(
    spark, spread_out, shape
):
    sizes = {"": 1, "de": 2, "en": 33, "\uff5e": 16, "\U0001f6b2": 17, "Z": 5}
    records = [
        (n * 7 % 40, f"text {n}", lang, None, n)
        for lang, size in sizes.items()
        for n in range(size)
    ]
    records += [(*record, None, "-", None) for record in make_edge_case_documents()]
    assert_matches_reference(spark, records, shape)


@pytest.mark.parametrize("languages", [["en"], ["en", "de", None]])
def test_single_leaf_is_its_own_subroot(spark, languages):
    assert_matches_reference(
        spark, [(1, "only", lang, "web", 4) for lang in languages], TreeShape()
    )


def test_parent_hash_state_is_reusable_at_every_slot():
    children = [sha256_hex(str(n)) for n in range(5)]
    parent = ParentNode(children)
    for slot, proof_step in enumerate(parent.resumptions):
        assert compute_root(sha256_hex("new"), [proof_step]) == sha256_hex(
            *children[:slot], sha256_hex("new"), *children[slot + 1 :]
        )
        assert (
            compute_root(children[slot], [proof_step])
            == parent.digest
            == sha256_hex(*children)
        )


def test_verify_flags_only_modified_deleted_and_inserted_rows(spark, tmp_path):
    records = [(n, f"text {n}", "en" if n % 3 else "de", "web", 6) for n in range(20)]
    records += [(None, text, None, None, None) for text in ("one", "two", "two")]
    unchanged = [record for record in records if record[0] not in (4, 5, 6)]
    changed = [(4, "text 4!", "en", "web", 6), (5, "text 5", "fr", "web", 6)]
    build_manifest(table(spark, records), shape=TreeShape(2, 2)).save(str(tmp_path))
    manifest = load_manifest(spark, str(tmp_path))
    result = manifest.verify(
        table(spark, [*unchanged, *changed, (99, "new", "en", "web", 3)])
    )

    paths = {doc_id: path for doc_id, *_, path in build_reference_manifest(records)}
    assert rows(result, "verified", "doc_id", "folded_root") == [
        *(
            (
                False,
                record[0],
                reference_root_from_proof(
                    reference_leaf_hash(*record), paths[record[0]]
                ),
            )
            for record in changed
        ),
        (False, 6, None),
        (False, 99, None),
        *sort_nulls_first([(True, record[0], manifest.root) for record in unchanged]),
    ]


def test_empty_table(spark):
    manifest = build_manifest(table(spark, []))
    assert (
        manifest.root is None
        and rows(manifest.proofs()) == rows(manifest.verify(table(spark, []))) == []
    )
