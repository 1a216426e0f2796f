"""Document fingerprints as Merkle trees over paragraphs and sections, using only built-in Spark functions.

Each line is a paragraph. A section ends after a blank line, or after a paragraph whose hash is below a threshold.
With this content-defined chunking, an edit changes only nearby branches and does not shift later section boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from rosterflow.functions.columns import ColumnOrName, as_column

# A paragraph whose hex hash sorts below this value ends its section (one in four on average).
_SECTION_BOUNDARY = "4"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, where Spark would otherwise re-evaluate it per array element."""
    return transform(array(value), body)[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _node_hash(level: str, content: Column) -> Column:
    """Hash `content` prefixed with its tree level, so that a leaf cannot collide with an internal node."""
    return sha2(concat_ws(":", lit(level), content), 256)


def _build_leaf(paragraph: Column, number: Column) -> Column:
    return struct(
        _node_hash("paragraph", paragraph).alias("hash"),
        number.alias("number"),
        length(paragraph).alias("n_chars"),
    )


def _build_section(leaves: Column) -> Column:
    return struct(
        _node_hash("section", leaves["hash"]).alias("hash"), leaves.alias("paragraphs")
    )


def _split_into_sections(leaves: Column) -> Column:
    def is_boundary(leaf: Column) -> Column:
        return (
            (leaf["n_chars"] == 0)
            | (leaf["hash"] < _SECTION_BOUNDARY)
            | (leaf["number"] == size(leaves) - 1)
        )

    def split_after(boundaries: Column) -> Column:
        def slice_section(boundary: Column, index: Column) -> Column:
            prev_boundary = coalesce(get(boundaries, index - 1), lit(-1))
            return F.slice(leaves, prev_boundary + 2, boundary - prev_boundary)

        return transform(transform(boundaries, slice_section), _build_section)

    return _let(F.filter(leaves, is_boundary)["number"], split_after)


def merkle_tree(text: ColumnOrName) -> Column:
    """Build a struct of the `root` hash and the `sections`, each with its `hash` and `paragraphs`.

    Roots are equal if and only if the texts are equal. Null is treated as empty text: one empty paragraph.
    """
    leaves = transform(split(coalesce(as_column(text), lit("")), "\n"), _build_leaf)
    return _let(
        _let(leaves, _split_into_sections),
        lambda sections: struct(
            _node_hash("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Replace `text` with its Merkle `tree`, which is all that downstream comparisons need."""
    return docs.withColumn("tree", merkle_tree("text")).drop("text")


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Dice coefficient of two trees' paragraph sets. Only identical texts score 1.

    The root counts as a one-character paragraph, so that moving or repeating a paragraph lowers the score.
    """

    def encode_nodes(tree: Column) -> Column:
        leaves = flatten(tree["sections"]["paragraphs"])
        weighted_hashes = transform(
            leaves, lambda leaf: concat_ws(":", leaf["n_chars"], leaf["hash"])
        )
        return array_append(weighted_hashes, concat(lit("1:"), tree["root"]))

    def sum_weights(nodes: Column) -> Column:
        return aggregate(
            nodes,
            lit(0.0),
            lambda acc, node: acc + substring_index(node, ":", 1).cast("int"),
        )

    jaccard = _let(
        array(encode_nodes(left), encode_nodes(right)),
        lambda pair: sum_weights(array_intersect(pair[0], pair[1]))
        / sum_weights(array_union(pair[0], pair[1])),
    )
    return 2 - 2 / (1 + jaccard)


def diff_trees(before: Column, after: Column) -> Column:
    """Return the added and removed paragraphs as a sorted array of structs (see `locate_edits` for the fields).

    Sections are compared first, and only unmatched ones are expanded into paragraphs. A null tree has no sections.
    """

    def tag_sections(tree: Column, change: str) -> Column:
        def tag_section(node: Column, index: Column) -> Column:
            return _struct(
                hash=node["hash"],
                change=lit(change),
                section=index,
                paragraphs=node["paragraphs"],
            )

        return transform(tree["sections"], tag_section)

    def tag_paragraphs(section: Column) -> Column:
        def tag_paragraph(node: Column) -> Column:
            fields = {
                "change": section["change"],
                "section": section["section"],
                "paragraph": node["number"],
            }
            return _struct(hash=node["hash"], **fields, n_chars=node["n_chars"])

        return transform(section["paragraphs"], tag_paragraph)

    sections = flatten(
        F.filter(
            array(tag_sections(before, "removed"), tag_sections(after, "added")),
            isnotnull,
        )
    )
    paragraphs = flatten(transform(_unmatched_nodes(sections), tag_paragraphs))
    return sort_array(
        transform(_unmatched_nodes(paragraphs), lambda node: node.dropFields("hash"))
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of fingerprinted documents, descending only into the branches whose hashes differ.

    Returns one row per added or removed paragraph: `doc_id`, `change` (`removed` or `added`), `section`, `paragraph`
    (both zero-based, in the version that contains it) and `n_chars`. Moving a paragraph does not count as an edit. A
    document missing from one version is reported as entirely removed or added. Null IDs cannot be joined and are
    dropped; duplicate IDs are resolved by keeping the row with the greatest root hash.
    """
    old, new = (
        version.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("tree").alias(name))
        for version, name in ((before, "old"), (after, "new"))
    )
    changed = old.join(new, "doc_id", "full").filter("NOT old.root <=> new.root")
    return changed.select("doc_id", inline(diff_trees(col("old"), col("new"))))


def _unmatched_nodes(nodes: Column) -> Column:
    """Return the nodes (`hash`, `change`, position) left after matching equal hashes across versions in order."""

    def drop_matched(group: Column) -> Column:
        def slice_unmatched(n_added: Column) -> Column:
            n_removed = size(group) - n_added
            return F.slice(
                group,
                when(n_added > n_removed, n_removed).otherwise(2 * n_added) + 1,
                F.abs(n_added - n_removed),
            )

        return _let(
            size(F.filter(group, lambda node: node["change"] == "added")),
            slice_unmatched,
        )

    def group_by_hash(sorted_nodes: Column) -> Column:
        def mark_group_end(node: Column, index: Column) -> Column:
            return when(
                ~node["hash"].eqNullSafe(get(sorted_nodes, index + 1)["hash"]),
                index + 1,
            )

        def split_at(group_ends: Column) -> Column:
            def slice_group(stop: Column, index: Column) -> Column:
                start = coalesce(get(group_ends, index - 1), lit(0))
                return F.slice(sorted_nodes, start + 1, stop - start)

            return transform(group_ends, slice_group)

        return _let(
            F.filter(transform(sorted_nodes, mark_group_end), isnotnull), split_at
        )

    return flatten(transform(_let(sort_array(nodes), group_by_hash), drop_matched))
