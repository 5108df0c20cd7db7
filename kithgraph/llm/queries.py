"""Predefined corpus queries. Each takes a SparkSession and the directory containing the Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and ``toxic``;
``embeddings`` has ``vec_id``, ``embedding`` and ``label``; and ``conversations`` has ``conv_id``, ``turn``,
``role`` and ``text``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm.digests import compute_id_list_digests
from kithgraph.llm.embedding_dedup import find_near_duplicate_vectors
from kithgraph.llm.exact_dedup import find_exact_duplicates, without_whitespace
from kithgraph.llm.graph_search import search
from kithgraph.llm.language import LanguageModel, fit_language_model, identify_languages
from kithgraph.llm.licenses import scan_licenses
from kithgraph.llm.mixing import compute_document_sizes, plan_mix
from kithgraph.llm.nn_descent import build_graph
from kithgraph.llm.packing import decompose, assign_sequence_ids, stored_order
from kithgraph.llm.pii import DISCOVERED_KIND, SEED_RULES, detect_pii
from kithgraph.llm.prefix_trie import build_prefix_trie
from kithgraph.llm.simhash import find_near_duplicates
from kithgraph.llm.spelling import count_words, group_spellings, extract_words
from kithgraph.llm.substring_dedup import remove_repeated_passages
from kithgraph.llm.toxicity import fit_toxicity_model, score_toxicity
from kithgraph.plans.hot_keys import join_counted
from kithgraph.plans.ordered import OrderedGroups
from kithgraph.plans.scratch import stage

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
QUERY_ID_STEP = 20


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 20% of ids held out as the test set for every model. A null id belongs to neither split."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 13 or more words that occur in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir), min_words=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return fit_language_model(documents.filter(~is_held_out()).select("text", "lang"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    documents = read_table(spark, data_dir)
    predictions = identify_languages(documents, train_language_model(documents))
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. An id with multiple labels is toxic if any label is."""
    documents = read_table(spark, data_dir).select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    labels = stage(train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = fit_toxicity_model(
        join_counted(documents, labels.rows, labels.count, "doc_id")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out(), "score", predicted
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts by kind, and spans formatted as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return detect_pii(read_table(spark, data_dir)).documents.select(
        "doc_id",
        *[count_spans(rule.kind) for rule in SEED_RULES],
        F.sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, highest template coverage, and spans formatted as ``license:start:end``."""
    spans = F.transform(
        "notices",
        lambda notice: F.concat_ws(
            ":", notice["license"], notice["start"], notice["end"]
        ),
    )
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join("licenses", ",").alias("licenses"),
        F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)).alias("coverage"),
        F.array_join(spans, ",").alias("spans"),
    )


def plan_curriculum(documents: DataFrame) -> DataFrame:
    """Plan a data mix of up to three epochs, with source weights cycling through 1, 2, 3 in name order.

    These are the mean weights. The schedule starts halfway between uniform and mean weights, and ends the same
    distance past the means.
    """
    sizes = compute_document_sizes(documents)
    sources = sizes.select("source", F.isnull("source").alias("is_unnamed")).distinct()
    ranked = (
        OrderedGroups.whole(sources, ["is_unnamed", "source"]).numbered("place").rows
    )
    mean = (F.col("place") - 1) % 3 + 1
    delta = (mean - 2) / 2
    return plan_mix(
        sizes,
        ranked.select("source", F.array(mean - delta, mean + delta).alias("weights")),
        max_epochs=3,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its first position in the curriculum.

    Rows are range-partitioned and sorted by that position. Ties are broken by id, and unsampled documents sort last.
    """
    plan = plan_curriculum(read_table(spark, data_dir)).withColumn(
        "first_position", F.get("positions", 0)
    )
    ordered = plan.orderBy(F.asc_nulls_last("first_position"), "doc_id")
    return ordered.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def tokenize_into_pieces(
    documents: DataFrame, order: Column | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and split its token ids into chunks of at most 2,048."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return decompose(
        documents, tokenizer_file, END_OF_DOCUMENT_ID, max_length=2048, order=order
    )


def build_sequence_manifest(
    documents: DataFrame, order: Column | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_into_pieces(documents, order, tokenizer_dir)
    sequences = assign_sequence_ids(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return sequences.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents, in table order, into unpadded training sequences of at most 2,048 tokens."""
    return build_sequence_manifest(read_table(spark, data_dir), stored_order())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 2."""
    groups = find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth id, find the top 20 other vectors by inner product.

    Every row also includes the ``recall`` measured against brute force, and whether the search had to be
    ``restarted`` from full pages to reach it.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    result = search(build_graph(embeddings), queries, k=20, exclude_own_id=True)
    return result.neighbours.withColumns(
        {"recall": F.lit(result.recall), "restarted": F.lit(result.restarted)}
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and mark the longest in each group as kept."""
    extra_columns = {"text_sha256": lambda content: F.sha2(content, 256)}
    return find_exact_duplicates(
        read_table(spark, data_dir), without_whitespace, F.length, extra_columns
    ).drop("row_key")


def build_spelling_groups(words: DataFrame) -> DataFrame:
    """Find the canonical spelling of each ``word`` that has five or more letters and occurs at least three times."""
    return group_spellings(count_words(words, min_length=5, min_count=3), dominance=2)


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the canonical spellings of the words in the corpus."""
    return build_spelling_groups(extract_words(read_table(spark, data_dir)))


def build_prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes, each with a checksum of the ids of the conversations that end at that node."""
    trie = build_prefix_trie(turns, conversations)
    node_keys = ["conv_id", "depth"]
    digests = compute_id_list_digests(trie.ends, node_keys, "member_id", "ends_sha256")
    return trie.nodes.join(digests, node_keys, "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )


def prefix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared conversation prefixes and the number of words saved by deduplicating them."""
    return build_prefix_report(read_table(spark, data_dir, "conversations"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93, and return each vector's link count and component."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93, label="label"
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalized
WINDOW best_first AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS LAST)
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

SPELLING_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
    WHERE length(run) >= 5 GROUP BY 1 HAVING n >= 3
), deletions AS (
    SELECT word, place, word[1:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), shortened AS (
    SELECT word, rest FROM deletions WHERE rest IN (SELECT word FROM words)
), near(word, other) AS (
    SELECT a.word, b.word FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened
), formed AS (
    SELECT w.word, w.n, count(other) AS n_near, max(o.n) FILTER (o.n >= 2 * w.n) AS form_n,
           first(other ORDER BY o.n DESC, other) FILTER (o.n >= 2 * w.n) AS form
    FROM words w LEFT JOIN near USING (word) LEFT JOIN words o ON o.word = other GROUP BY 1, 2
), rooted(word, root) AS (
    SELECT word, word FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN rooted ON rooted.word = form
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
"""

PREFIX_REPORT_SQL = r"""
WITH steps AS (
    SELECT conv_id, list([coalesce(role, ''), coalesce(text, '')]) OVER so_far AS prefix,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS words,
           count(*) OVER so_far = count(*) OVER (PARTITION BY conv_id) AS is_last
    FROM conversations WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST ROWS UNBOUNDED PRECEDING)
    UNION ALL SELECT DISTINCT conv_id, [], 0, false FROM conversations
), nodes AS (
    SELECT prefix, min(conv_id) AS conv_id, count(*) AS n_convs, (count(*) - 1) * min(words) AS saved,
           bool_and(is_last) AS is_leaf, string_agg(conv_id, ',' ORDER BY conv_id) FILTER (is_last) AS ends
    FROM steps GROUP BY prefix
), subtrees AS (
    SELECT prefix[1:depth] AS prefix, depth, count(*) FILTER (len(below.prefix) = depth + 1) AS n_children,
           count(*) FILTER (is_leaf) AS n_leaves, sum(saved)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(len(prefix) + 1)) AS depth FROM nodes) below GROUP BY 1, 2
)
SELECT node.conv_id, depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children, n_leaves, saved_tokens,
       sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes node JOIN subtrees USING (prefix)
LEFT JOIN nodes parent ON parent.prefix = CASE WHEN depth > 0 THEN node.prefix[1:depth - 1] END
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
