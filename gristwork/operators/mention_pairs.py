"""Pair the drug and side-effect mentions in each post as input for the relation classifier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristwork.functions.spans import SENTENCE, find_spans, match_start
from gristwork.limits import KEY_ROWS
from gristwork.operators.entities import Gazetteer, mention_span
from gristwork.operators.segments import join_by_post, with_token_matches
from gristwork.workspace import checkpoint, repartition_by_keys


def _get_mentions_with_running_counts(posts: DataFrame) -> DataFrame:
    """Return one row per mention with running counts at its start and end offsets.

    ``before`` counts the mentions that end and the sentences that start at or before the mention's start. ``through``
    counts the mentions and sentences that start before its end. Counts between two mentions follow by subtraction.
    """

    def build_event(position: Column, event_type: str, mention: Column) -> Column:
        return F.struct(
            position.alias("position"),
            F.lit(event_type).alias("kind"),
            mention.alias("mention"),
        )

    def build_boundary_events(mention: Column) -> Column:
        span = mention["span"]
        return F.array(
            build_event(span["start_pos"], "start", mention),
            build_event(span["end_pos"], "end", mention),
        )

    mentions_with_spans = F.transform(
        "mentions", lambda mention: mention.withField("span", mention_span(mention))
    )
    sentence_events = F.transform(
        find_spans(F.col("message"), SENTENCE),
        lambda sentence: build_event(match_start(sentence), "sentence", F.lit(None)),
    )
    events = with_token_matches(posts).select(
        "row_key",
        "n_shares",
        F.inline(
            F.concat(
                F.flatten(F.transform(mentions_with_spans, build_boundary_events)),
                sentence_events,
            )
        ),
    )
    # Events at the same position sort in the order: end, sentence, start.
    running_window = (
        Window.partitionBy("row_key")
        .orderBy("position", "kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_running_counts(event_type: str) -> Column:
        def count_mentions(entity_type: str) -> Column:
            return F.count_if(
                (F.col("kind") == event_type)
                & (F.col("mention.entity_type") == entity_type)
            ).over(running_window)

        sentence_count = F.count_if(F.col("kind") == "sentence").over(running_window)
        return F.struct(
            count_mentions("DRUG").alias("drugs"),
            count_mentions("SE").alias("effects"),
            sentence_count.alias("sentences"),
        )

    with_counts = events.withColumns(
        {
            "before": F.when(F.col("kind") == "start", build_running_counts("end")),
            "through": F.when(F.col("kind") == "end", build_running_counts("start")),
        }
    )
    events_by_mention = with_counts.filter(F.col("kind") != "sentence").groupBy(
        "row_key", "n_shares", "mention"
    )
    return events_by_mention.agg(
        F.max("before").alias("before"), F.max("through").alias("through")
    )


def build_drug_effect_pairs(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each post's non-overlapping drug and side-effect mention pairs, with features of the text between them.

    Each pair takes constant time. The join is salted to avoid skew: a post's drug mentions are split into buckets
    (``share``) according to its pair count, so a post with many mentions is spread across many tasks.
    """

    def count_mentions(entity_type: str) -> Column:
        return F.size(
            F.filter("mentions", lambda mention: mention["entity_type"] == entity_type)
        ).cast("bigint")

    post_mentions = Gazetteer(phrases, ("DRUG", "SE")).mentions_by_post(posts)
    n_buckets = F.ceil(
        count_mentions("DRUG") * count_mentions("SE") / KEY_ROWS.of(posts.sparkSession)
    )
    candidate_posts = join_by_post(
        posts,
        post_mentions.withColumn("n_shares", n_buckets).filter(F.col("n_shares") > 0),
        "inner",
    )
    mentions = checkpoint(_get_mentions_with_running_counts(candidate_posts))

    def get_salted_mentions(entity_type: str, alias: str, salt: Column) -> DataFrame:
        fields = F.struct(
            "mention.span.*",
            "mention.first_token",
            "mention.last_token",
            "before",
            "through",
        )
        entity_mentions = mentions.filter(F.col("mention.entity_type") == entity_type)
        return repartition_by_keys(
            entity_mentions.select("row_key", salt.alias("share"), fields.alias(alias)),
            "row_key",
            "share",
        )

    drugs = get_salted_mentions("DRUG", "drug", F.pmod("before.drugs", "n_shares"))
    effects = get_salted_mentions(
        "SE", "effect", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    )
    drug, effect = F.col("drug"), F.col("effect")
    drug_first = drug["end_pos"] <= effect["start_pos"]
    effect_first = effect["end_pos"] <= drug["start_pos"]
    pairs = drugs.join(effects.hint("merge"), ["row_key", "share"]).filter(
        drug_first | effect_first
    )
    earlier = F.when(drug_first, drug).otherwise(effect)
    later = F.when(drug_first, effect).otherwise(drug)

    def count_between(field: str) -> Column:
        return F.greatest(
            later["before"][field] - earlier["through"][field], F.lit(0)
        ).cast("int")

    return pairs.select(
        "row_key",
        drug["start_pos"].alias("drug_start"),
        effect["start_pos"].alias("effect_start"),
        drug["span_text"].alias("drug_text"),
        effect["span_text"].alias("effect_text"),
        F.when(drug_first, "drug_first")
        .otherwise("effect_first")
        .alias("mention_order"),
        (later["first_token"] - earlier["last_token"] - 1).alias("distance"),
        count_between("drugs").alias("drugs_in_between"),
        count_between("effects").alias("se_in_between"),
        count_between("sentences").alias("sentences_in_between"),
    )
