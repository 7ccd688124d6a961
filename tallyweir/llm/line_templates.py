"""Remove boilerplate lines using log-parser-style template mining.

Each line is routed through a fixed-depth parse tree, as in Drain (He, Zhu, Zheng and Lyu, 2017):
first by token count, then by leading tokens. Tokens containing a digit are masked up front.
Lines within a leaf are ranked by how frequent their tokens are at each position. Each line is
assigned to the template of the top-ranked similar line, regardless of which positions differ.
Unlike Drain's greedy clustering, the result is independent of input order, and a leaf of any size
can be processed in parallel across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.documents import (
    bind,
    join_findings,
    keyed_documents,
    keyed_texts,
    named_struct,
    split_words,
    unpack_with_text,
)
from tallyweir.operators.joins import measured_join, skew_join
from tallyweir.session import shuffle_cleanup
from tallyweir.storage.scratch import Saved, save

WILDCARD = "<*>"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s0-9]++(?!\S)"
_LEAF_ROW_BYTES = 32


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for detecting recurring templates.

    A template is recurring if it appears in at least ``min_documents`` distinct texts. Lines longer
    than ``passage_words`` tokens only need two, since they are unlikely to repeat by chance.

    The tree branches on the first ``depth`` tokens. Similar lines match on ``constant_percent`` of
    all their tokens, including the leading ones, so even a short line can have a variable field.
    """

    depth: int = 3
    constant_percent: int = 60
    min_documents: int = 5
    passage_words: int = 50

    def __post_init__(self):
        if (
            self.depth < 1
            or self.min_documents < 2
            or not 0 < self.constant_percent <= 100
        ):
            raise ValueError(
                "Need depth >= 1, min_documents >= 2 and constant_percent in 1..100"
            )
        if self.passage_words < 0:
            raise ValueError("Need passage_words >= 0")


def recurring_templates(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring ``template`` with ``n_documents`` and ``first_doc_id`` (lowest id)."""
    with shuffle_cleanup(documents.sparkSession):
        lines = _assign_line_templates(documents, tree, "masked").rows
    variants = lines.select("template_id", "masked").distinct()
    fields = variants.select(
        "template_id", F.posexplode(_tokens()).alias("position", "token")
    )
    template_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    fields = fields.groupBy("template_id", "position").agg(
        template_token.alias("token")
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("position", "token"))).token
    templates = fields.groupBy("template_id").agg(
        F.concat_ws(" ", ordered_tokens).alias("template")
    )
    return (
        _aggregate_recurring_templates(lines, tree)
        .join(templates, "template_id")
        .select("template", "n_documents", F.col("first.doc_id").alias("first_doc_id"))
    )


def remove_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text`` and the zero-based ``dropped_lines`` for each row.

    Text is split on line feeds, and blank lines are always kept. Exact duplicate texts are counted
    once and cleaned identically, leaving them to document deduplication. With ``keep_first``, the
    text with the lowest id keeps its lines for a template, so no passage is lost from the corpus.
    Numeric-only lines are removed only if the numbers themselves recur. Null text stays null.

    A run of short lines is also removed if it exceeds ``passage_words`` tokens and appears in at
    least two texts.
    """
    cleaned = _clean_documents(documents, tree, keep_first)
    return cleaned.select("row.doc_id", "text", "dropped_lines")


def strip_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Clean ``text`` as in ``remove_recurring_lines``, preserving all other columns.

    Documents that have all their words removed are dropped.
    """
    cleaned = _clean_documents(documents, tree, keep_first)
    retained = cleaned.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return unpack_with_text(retained, F.col("text"))


def _clean_documents(
    documents: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    with shuffle_cleanup(documents.sparkSession):
        lines = _assign_line_templates(documents, tree)
        passages = save(_passages(documents, tree))
        line_no = F.explode("line_nos").alias("line_no")
        passage_lines = _find_recurring_lines(passages.rows, tree, keep_first).select(
            "row", line_no
        )
        lines_to_drop = (
            _find_recurring_lines(lines.rows, tree, keep_first)
            .select("row", "line_no")
            .union(passage_lines)
        )
        line_numbers = F.sort_array(F.collect_set("line_no")).alias("dropped_lines")
        drops_by_row = lines.advance(
            lines_to_drop.groupBy("row").agg(line_numbers),
            extra_bytes=F.sum(4 * F.size("dropped_lines")),
        )
        passages.discard()
    text = F.col("document.text")
    dropped_lines = F.col("dropped_lines")
    return join_findings(keyed_documents(documents), drops_by_row, "left").select(
        "row",
        "document",
        F.when(dropped_lines.isNull(), text)
        .otherwise(_without_lines(text, dropped_lines))
        .alias("text"),
        F.coalesce(dropped_lines, F.array()).alias("dropped_lines"),
    )


def _without_lines(text: Column, dropped_lines: Column) -> Column:
    """Remove the given line numbers from ``text`` in linear time. They must be sorted."""

    def slice_retained_lines(lines: Column) -> Column:
        lower_bounds = F.array_prepend(dropped_lines, -1)
        upper_bounds = F.array_append(dropped_lines, F.size(lines))
        return F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
        )

    return F.concat_ws("\n", F.flatten(bind(F.split(text, "\n"), slice_retained_lines)))


def _find_recurring_lines(
    occurrences: DataFrame, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    recurring = skew_join(
        occurrences, _aggregate_recurring_templates(occurrences, tree), "template_id"
    )
    return (
        recurring.filter("row.text_hash != first.text_hash")
        if keep_first
        else recurring
    )


def _is_recurring(tree: TemplateTree) -> Column:
    min_documents = F.when(F.col("n_tokens") > tree.passage_words, 2).otherwise(
        tree.min_documents
    )
    return F.col("n_documents") >= min_documents


def _aggregate_recurring_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    nulls_last = F.struct(F.isnull("row.doc_id"), "row")
    return (
        lines.groupBy("template_id", "n_tokens")
        .agg(
            F.count_distinct("row.text_hash").alias("n_documents"),
            F.min(nulls_last).row.alias("first"),
        )
        .filter(_is_recurring(tree))
    )


def _passages(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the minimal runs of short lines exceeding ``passage_words``, with their ``line_nos``.

    Runs are built forward and backward from each line, so together they cover any longer passage.
    """
    token_limit = tree.passage_words

    def summarize_line(line: Column, line_no: Column) -> Column:
        return bind(
            split_words(line),
            lambda words: named_struct(
                line_no=line_no, n_tokens=F.size(words), hash=F.xxhash64(words)
            ),
        )

    def extend_run(run: Column, line: Column) -> Column:
        extended = named_struct(
            n_lines=run.n_lines + 1, n_tokens=run.n_tokens + line.n_tokens
        )
        return F.when(run.n_tokens > token_limit, run).otherwise(extended)

    def find_leading_passage(lines: Column, direction: str) -> Column:
        def build_passage(run: Column) -> Column:
            run_lines = F.slice(lines, 1, run.n_lines)
            digest = F.xxhash64(F.lit(direction), run_lines.hash)
            passage = named_struct(
                template_id=digest, n_tokens=run.n_tokens, line_nos=run_lines.line_no
            )
            return F.when(
                (run.n_tokens > token_limit)
                & (F.array_max(run_lines.n_tokens) <= token_limit),
                passage,
            )

        return F.aggregate(
            lines, named_struct(n_lines=0, n_tokens=0), extend_run, build_passage
        )

    def find_passages(direction: str) -> Column:
        def find_passage_at(_: Column, index: Column) -> Column:
            return find_leading_passage(
                F.slice(direction, index + 1, token_limit + 1), direction
            )

        return F.transform(direction, find_passage_at)

    lines = F.filter(
        F.transform(F.split("text", "\n"), summarize_line),
        lambda line: line.n_tokens > 0,
    )
    texts = keyed_texts(documents).select(
        "row", F.explode(F.array(lines)).alias("forward")
    )
    texts = texts.withColumn("backward", F.explode(F.array(F.reverse("forward"))))
    passages = texts.select(
        "row",
        F.inline_outer(F.concat(find_passages("forward"), find_passages("backward"))),
    )
    return passages.filter(F.isnotnull("template_id"))


def _assign_line_templates(
    documents: DataFrame, tree: TemplateTree, *extra_cols: str
) -> Saved:
    """Assign a template to each (``row``, ``line_no``), skipping leaves too rare to recur."""
    lines = keyed_texts(documents).select(
        "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Wrap the leaf key in a generator so it is not recomputed by every filter and join on it.
    leaf = F.inline(
        F.array(bind(split_words(F.col("line")), lambda words: _leaf_key(words, tree)))
    )
    lines = lines.filter(F.col("line").rlike(r"\S")).select("*", leaf)

    n_documents = F.count_distinct("row.text_hash").alias("n_documents")
    leaf_counts = lines.groupBy("leaf", "n_tokens").agg(n_documents)
    frequent_leaves = save(leaf_counts.filter(_is_recurring(tree)).select("leaf"))
    lines = measured_join(
        lines, frequent_leaves.rows, "leaf", frequent_leaves.count * _LEAF_ROW_BYTES
    )
    # Leave numeric-only lines unmasked, or all table rows of equal width would share a template.
    tokens = split_words(F.col("line"))
    masked = F.when(
        F.col("line").rlike(_TOKEN_WITHOUT_DIGIT), _mask_numeric_tokens(tokens)
    ).otherwise(tokens)
    lines = lines.withColumn("masked", F.concat_ws(" ", masked)).drop("line")
    lines = frequent_leaves.advance(lines.withColumn("shape", _digest(F.col("masked"))))

    templates = _templates(lines.rows, tree)
    parsed = skew_join(lines.rows, templates.rows, "shape")
    parsed = lines.advance(
        parsed.select("row", "line_no", "n_tokens", "template_id", *extra_cols)
    )
    templates.discard()
    return parsed


def _leaf_key(tokens: Column, tree: TemplateTree) -> Column:
    leaf = F.xxhash64(
        F.size(tokens), _mask_numeric_tokens(F.slice(tokens, 1, tree.depth))
    )
    return named_struct(leaf=leaf, n_tokens=F.size(tokens))


def _mask_numeric_tokens(tokens: Column) -> Column:
    return F.transform(
        tokens, lambda t: F.when(t.rlike("[0-9]"), WILDCARD).otherwise(t)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _tokens(col_name: str = "masked") -> Column:
    return F.split(col_name, " ")


def _hamming_distance(left_col: str, right_col: str) -> Column:
    mismatches = F.zip_with(_tokens(left_col), _tokens(right_col), lambda a, b: a != b)
    return F.size(F.array_remove(mismatches, False))


def _max_distance(tree: TemplateTree) -> Column:
    """Return the maximum Hamming distance to a similar line. At least one word must match."""
    n_tokens = F.col("n_tokens")
    n_leading = F.least(n_tokens, F.lit(tree.depth))
    # Only numeric-only lines keep their digits, and short ones often partially match by chance.
    n_fixed = F.when(F.col("masked").rlike("[0-9]"), n_leading).otherwise(0)
    n_constant = F.greatest(
        n_leading, n_fixed + F.ceil((n_tokens - n_fixed) * tree.constant_percent / 100)
    )
    return F.least(
        n_tokens - n_constant, F.size(F.array_remove(_tokens(), WILDCARD)) - 1
    ).cast("int")


def _templates(lines: DataFrame, tree: TemplateTree) -> Saved:
    """Map each ``shape`` (a distinct line after masking numbers) to its ``template_id``."""
    weights = lines.groupBy("shape").agg(
        F.count_distinct("row.text_hash").alias("weight")
    )
    distinct_shapes = lines.select("shape", "leaf", "n_tokens", "masked").distinct()
    shapes = save(distinct_shapes.withColumn("slack", _max_distance(tree)))

    # Lines within half the maximum distance of one anchor are pairwise similar, so skip the search.
    anchors = shapes.rows.groupBy("leaf").agg(F.min("masked").alias("anchor"))
    is_uniform = (
        2 * F.max(_hamming_distance("masked", "anchor")) <= F.min("slack")
    ).alias("is_uniform")
    with_anchors = skew_join(shapes.rows, anchors, "leaf")
    leaves = save(
        with_anchors.groupBy("leaf").agg(is_uniform, F.min("shape").alias("delegate"))
    )
    non_uniform = skew_join(
        shapes.rows, leaves.rows.filter("NOT is_uniform").select("leaf"), "leaf"
    )
    non_uniform = save(non_uniform.join(weights, "shape"))

    centres = _assign_centres(non_uniform.rows)
    assignments = skew_join(shapes.rows, leaves.rows, "leaf").join(
        centres.rows, "shape", "left"
    )
    template_id = F.coalesce(
        F.when(F.col("is_uniform"), F.col("delegate")), "centre.id", "shape"
    )
    templates = centres.advance(
        assignments.select("shape", template_id.alias("template_id"))
    )
    for table in (shapes, leaves, non_uniform):
        table.discard()
    return templates


def _assign_centres(shapes: DataFrame) -> Saved:
    """Return the rank of the best higher-ranked match, if any, as each ``shape``'s ``centre``.

    Each shape is first compared with the top entry of each of its posting lists, then only with
    shapes that outrank its best match so far. This assigns the variants of a line to their centre
    without comparing them pairwise.
    """
    postings = save(_postings(shapes))
    top_candidates = postings.rows.groupBy("field").agg(
        F.min("rank").alias("candidate")
    )
    initial_matches = save(
        _select_best_matches(skew_join(postings.rows, top_candidates, "field"), shapes)
    )

    with_bounds = postings.rows.join(
        initial_matches.rows, F.col("rank.id") == F.col("shape"), "left"
    )
    with_bounds = with_bounds.select(
        "field", "rank", F.coalesce("centre", "rank").alias("bound")
    )
    candidates = postings.rows.withColumnRenamed("rank", "candidate")
    higher_ranked = skew_join(
        candidates, with_bounds.drop("rank").distinct(), "field"
    ).filter("candidate < bound")
    improved_matches = _select_best_matches(
        skew_join(with_bounds, higher_ranked, ["field", "bound"]), shapes
    )
    best_matches = (
        initial_matches.rows.union(improved_matches)
        .groupBy("shape")
        .agg(F.min("centre").alias("centre"))
    )
    centres = initial_matches.advance(best_matches)
    postings.discard()
    return centres


def _postings(shapes: DataFrame) -> DataFrame:
    """Index each shape's ``rank`` by its ``slack + 1`` rarest fields.

    Similar shapes share at least one of these fields.
    """
    field = F.xxhash64("leaf", "position", "token").alias("field")
    fields = shapes.select("*", F.posexplode(_tokens()).alias("position", "token"))
    fields = fields.filter(F.col("token") != WILDCARD).select(
        "shape", "slack", "weight", field
    )
    field_stats = fields.groupBy("field").agg(
        F.sum("weight").alias("support"), (F.count("*") > 1).alias("is_shared")
    )
    fields_by_rarity = F.sort_array(
        F.collect_list(F.struct("is_shared", "support", "field"))
    )
    ranked = (
        skew_join(fields.drop("weight"), field_stats, "field")
        .repartition("shape")
        .groupBy("shape", "slack")
        .agg((-F.sum("support")).alias("dissent"), fields_by_rarity.alias("fields"))
    )
    rank = F.struct("dissent", F.col("shape").alias("id")).alias("rank")
    rarest_fields = ranked.select(
        rank, F.inline(F.slice("fields", 1, F.col("slack") + 1))
    )
    return rarest_fields.filter("is_shared").select("field", "rank")


def _select_best_matches(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Select each shape's top-ranked similar candidate from (``rank``, ``candidate``) pairs."""
    pairs = pairs.filter("candidate < rank").select(
        F.col("rank.id").alias("shape"), "candidate"
    )
    pairs = pairs.distinct().withColumn("other", F.col("candidate.id"))
    other_shapes = shapes.selectExpr(
        "shape AS other", "masked AS other_masked", "slack AS other_slack"
    )
    joined = skew_join(skew_join(pairs, shapes, "shape"), other_shapes, "other")
    matches = joined.filter(
        _hamming_distance("masked", "other_masked") <= F.least("slack", "other_slack")
    )
    return matches.groupBy("shape").agg(F.min("candidate").alias("centre"))
