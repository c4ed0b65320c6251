"""Document fingerprints: a Merkle tree over sections and paragraphs.

Sections are separated by blank lines and paragraphs by line breaks.  A
paragraph's node is the digest of its text, a section's that of its
paragraphs, and the root that of all sections.  Equal roots mean equal texts;
where roots differ, differing paragraph nodes show where the edit is.  Each
paragraph also keeps short hashes of its phrases, from which two trees'
likeness is measured even if every paragraph was touched.

A NULL text has the fingerprint of the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to 24 characters and the rest of the word (24 more at most), ending early with a sentence.
PHRASE = r"[^.!?\n]{1,24}[^.!?\s]{0,24}[.!?\s]*|[.!?\s]+"


def fingerprint(text: Column) -> Column:
    """The tree as struct<root, sections: array<struct<node, paragraphs: array<struct<node, phrases>>>>>."""
    def paragraph(p: Column) -> Column:
        phrases = F.transform(F.regexp_extract_all(p, F.lit(PHRASE), F.lit(0)), lambda x: F.hash(x))
        return F.struct(F.md5(p).alias("node"), phrases.alias("phrases"))

    def section(s: Column) -> Column:
        return F.transform(F.split(s, "\n"), paragraph)

    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    sections = F.transform(paragraphs, lambda ps: F.struct(
        F.md5(F.array_join(F.transform(ps, lambda p: p["node"]), ",")).alias("node"), ps.alias("paragraphs")))
    return F.transform(F.array(sections), lambda s: F.struct(
        F.sha2(F.array_join(F.transform(s, lambda x: x["node"]), ","), 256).alias("root"), s.alias("sections")))[0]


def phrases(tree: Column) -> Column:
    """The distinct phrase hashes of a tree."""
    return F.array_distinct(F.flatten(F.transform(
        tree["sections"], lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["phrases"])))))


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """(section, paragraph) positions, from 0, of paragraphs that ``other`` lacks.

    Sections whose nodes agree are skipped without looking at their paragraphs.
    """
    theirs = F.transform(other["sections"], lambda s: s["node"])
    nodes = F.flatten(F.transform(other["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["node"])))
    return F.flatten(F.transform(tree["sections"], lambda s, i: F.when(
        F.array_contains(theirs, s["node"]), F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
        F.filter(F.transform(s["paragraphs"], lambda p, j: F.when(
            ~F.array_contains(nodes, p["node"]), F.struct(i.alias("section"), j.alias("paragraph")))),
            lambda x: x.isNotNull()))))


def likeness(own: Column, other: Column) -> Column:
    """Mean of the shares of each set that the other one holds too; 1 if both are empty."""
    shared = F.size(F.array_intersect(own, other))
    return (F.when((F.size(own) == 0) & (F.size(other) == 0), 1.0).when(shared == 0, 0.0)
            .otherwise((shared / F.size(own) + shared / F.size(other)) / 2))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited version, and measure likenesses.

    ``versions`` has doc_id, text, edited_text and next_phrases, another document's phrases to compare with.
    """
    trees = versions.select("doc_id", "next_phrases", text_length("text").alias("n_chars"),
                            F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
                            fingerprint(F.col("text")).alias("tree"), fingerprint(F.col("edited_text")).alias("edited_tree"))
    found = trees.select("doc_id", "n_chars", "edited_sha256", F.col("tree.root").alias("fingerprint"),
                         F.col("edited_tree.root").alias("edited_fingerprint"), phrases(F.col("tree")).alias("phrases"),
                         phrases(F.col("edited_tree")).alias("edited_phrases"), "next_phrases")
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness(F.col("phrases"), F.col("edited_phrases")).alias("near_edited"),
                        likeness(F.col("phrases"), F.col("next_phrases")).alias("near_next"))


def text_length(column: str) -> Column:
    return F.length(F.coalesce(column, F.lit(""))).cast("long")
