"""Ready-to-run corpus jobs over a folder of Parquet tables.

Every function takes a session and the folder that holds the tables
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), or takes
the table itself, and returns a DataFrame. Jobs that keep intermediate results
write them to the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    chat_logs, merkle_manifest, near_copies, packing, page_text, prefix_trie, source_mix, toxicity, url_filter,
)
from tarmac.llm.curve_search import nearest
from tarmac.llm.labelled_urls import labelled_urls
from tarmac.llm.license_rules import scan_licences
from tarmac.llm.threshold_search import highest_scores
from tarmac.llm.vectors import is_finite

#: Weights of document sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: Score from which a document counts as toxic.
TOXIC = 0.7

#: Every how many ids a vector is a query.
QUERY_STEP = 20

#: What is known about hosts and paths; the URL model decides on all others.
URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "com"),
    url_filter.Rule(url_filter.BLOCK, "example.com", "/en/"),
    url_filter.Rule(url_filter.ALLOW, "www.example.com", "/en/"),
    url_filter.Rule(url_filter.BLOCK, "net", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "net", "/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found neighbours of every 20th embedding, by inner product."""
    return nearest(table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % QUERY_STEP == 0)


def highest_quantized_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products of every 20th embedding, exactly, in steps of 1/64."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    usable = table(spark, folder, "embeddings").filter(is_finite(F.col("embedding")))  # NaN would become 0
    quantized = usable.select("vec_id", steps.alias("steps"))
    return highest_scores(quantized, "vec_id", "steps", F.col("vec_id") % QUERY_STEP == 0)


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix takes, beside its source's size and target."""
    docs = table(spark, folder, "documents")
    mixed = source_mix.mix(docs, "doc_id", "text", "source", SOURCE_WEIGHTS, keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "finish")


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """Learns the lexicon from the labelled documents that are not held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    rows = docs.select("doc_id", "text").join(known, "doc_id")
    return toxicity.fit(rows.select(F.col("doc_id").alias("id"), "text", "toxic"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: score from 0 to 1, and 1 as prediction from 0.7."""
    docs = table(spark, folder, "documents")
    lexicon = toxicity_lexicon(docs, table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """``event_digests`` of conversations (conv_id, turn, role, text) that hold each message as it was in the end."""
    return event_digests(
        conversations.select(
            F.col("conv_id").alias("conversation"),
            F.col("turn").alias("sequence"),
            F.monotonically_increasing_id().alias("message"),
            F.lit("message").alias("kind"),
            "role",
            "text",
        )
    )


def event_digests(events: DataFrame) -> DataFrame:
    """Formats logged events (see ``chat_logs.final_messages``) for training and reads the result back.

    Per conversation: its turns and their hash as parsed from the formatted text,
    length and hash of what the loss mask covers, and the formatted length. Equal
    hashes of the original turns prove that formatting loses nothing.
    """
    rendered = chat_logs.render(chat_logs.final_messages(events)).select(
        "conversation",
        chat_logs.transcript(F.col("segments")).alias("formatted"),
        chat_logs.trained_text(F.col("segments")).alias("trained"),
    )
    turns = rendered.withColumn("turns", chat_logs.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names."""
    found = scan_licences(table(spark, folder, "documents"), "doc_id", "text")
    return found.withColumnRenamed("id", "doc_id")


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary that documents are packed with, in ``folder`` or where TOKENIZER_DIR points."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of documents (doc_id, text) in sequences of 2048 tokens, with their token ids."""
    packed = packing.pack(docs, "doc_id", "text", tokenizer or tokenizer_file())
    return packed.withColumnsRenamed({"id": "doc_id", "sequence": "sequence_id"})


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    packed = packed_pieces(table(spark, folder, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    text = page_text.main_text_column(F.col("html")).alias("text")
    return table(spark, folder, "pages").select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of near copies of every document."""
    found = near_copies.near_copies(table(spark, folder, "documents"), "doc_id", "text")
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page may be used, by the rules for its URL or else by the URL model."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, unwanted int").coalesce(1)
    pages = table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge(pages, "url", URL_RULES, url_filter.fit(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted")


def conversation_savings(conversations: DataFrame) -> DataFrame:
    """What conversations (conv_id, turns) share from the start, node by node of their prefix trie."""
    nodes = prefix_trie.trie_nodes(conversations, "conv_id", "turns")
    return nodes.select(
        F.col("id").alias("conv_id"), "depth", F.col("parent_id").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.col("ends_digest").alias("ends_sha256"),
    )


def document_proofs(docs: DataFrame) -> DataFrame:
    """Checks received copies of documents against the root of the dataset's manifest.

    ``docs`` has the columns of ``documents`` and ``received_text``, the text as it
    arrived elsewhere. Every language has a tree of its own. ``folded_root`` is what the
    received copy gives with the document's proof; it is the root only if nothing changed.
    """
    digest = lambda text: merkle_manifest.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    leaves = docs.select("doc_id", "lang", digest("text").alias("leaf"), digest("received_text").alias("received"))
    proved = merkle_manifest.manifest(leaves, "lang", "doc_id", "leaf")
    siblings = F.array_join(merkle_manifest.siblings(F.col("proof")), "")
    proved = proved.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle_manifest.folded(F.col("row.received"), F.col("proof")).alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
