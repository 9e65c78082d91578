"""Build the eleven annotation layers of a post and serialize them to cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.functions.spans import (
    SENTENCE,
    SPLIT,
    find_spans,
    layer_from_json,
    layer_to_json,
    match_to_span,
    gap_spans,
)
from gristwork.operators.cells import PROCESSED, is_cell, to_cells
from gristwork.operators.entities import Gazetteer
from gristwork.operators.segments import regroup_tokens, explode_tokens
from gristwork.operators.tagging import (
    NOUN_CHUNK,
    VERB_GROUP,
    Tagger,
    chunk_layer,
    tag_entry,
    with_tags,
)

# The cell that stores each layer as JSON.
LAYER_CELLS = {
    "tokens": "gen:token",
    "spaces": "gen:spaceToken",
    "sentences": "gen:sentence",
    "splits": "gen:split",
    "verb_groups": "gen:verbGroup",
    "noun_chunks": "gen:nounChunk",
    "drugs": "ner:drug",
    "side_effects": "ner:sideEffect",
    "regimens": "ner:regimen",
    "alt_therapies": "ner:altTherapy",
    "alt_drugs": "ner:altDrug",
}

# Status cells written with the layers: the post is annotated, and the four downstream stages are pending.
STATUS_CELLS = {
    PROCESSED: "1",
    "f:dStatus": "0",
    "f:rStatus": "0",
    "f:adStatus": "0",
    "f:atStatus": "0",
}

# The entity type of each entity layer.
ENTITY_LAYERS = {
    "drugs": "DRUG",
    "side_effects": "SE",
    "regimens": "REG",
    "alt_therapies": "ALT_THERAPY",
    "alt_drugs": "ALT_DRUG",
}


class Annotator:
    """Combines the tagger and the gazetteer. Build it once and reuse it across batches."""

    def __init__(self, lexicon: DataFrame, phrases: DataFrame):
        self._tagger = Tagger(lexicon)
        self._gazetteer = Gazetteer(phrases)

    def layers(self, posts: DataFrame) -> DataFrame:
        """Return one row per post with a column per layer. A null or empty message produces empty layers."""
        tokens = self._gazetteer.mark(
            self._tagger.tag(explode_tokens(posts, self._gazetteer.longest))
        )
        entries = {
            "tag_entries": F.when(F.col("is_first"), tag_entry()),
            "mentions": F.col("mention"),
        }
        tagged_posts = with_tags(regroup_tokens(tokens, **entries))

        def build_regex_layer(pattern: str) -> Column:
            return F.transform(
                find_spans(F.col("message"), pattern),
                lambda match: match_to_span(match),
            )

        layers = {
            "tokens": F.transform(
                "token_matches",
                lambda token, idx: match_to_span(token, F.col("tags")[idx]),
            ),
            "spaces": gap_spans(F.col("token_matches"), F.col("message")),
            "sentences": build_regex_layer(SENTENCE),
            "splits": build_regex_layer(SPLIT),
            "verb_groups": chunk_layer(VERB_GROUP),
            "noun_chunks": chunk_layer(NOUN_CHUNK),
            **{
                name: self._gazetteer.layer("mentions", entity_type)
                for name, entity_type in ENTITY_LAYERS.items()
            },
        }
        passthrough_cols = [name for name in posts.columns if name != "message"]
        return tagged_posts.select(
            *passthrough_cols, *(layer.alias(name) for name, layer in layers.items())
        )


def encode_layers(layers: DataFrame) -> DataFrame:
    return layers.withColumns({name: layer_to_json(name) for name in LAYER_CELLS})


def decode_layers(encoded: DataFrame) -> DataFrame:
    return encoded.withColumns({name: layer_from_json(name) for name in LAYER_CELLS})


def annotation_cells(layers: DataFrame, *keep: str) -> DataFrame:
    """Convert each post to sixteen cells: eleven layer cells and five status cells."""
    values = {column: F.col(name) for name, column in LAYER_CELLS.items()}
    values |= {column: F.lit(value) for column, value in STATUS_CELLS.items()}
    return to_cells(encode_layers(layers), values, *keep)


def span_count() -> Column:
    """Count the spans in a stored layer cell. Returns null for status cells."""
    return F.when(F.col("family") != "f", F.json_array_length("cell_value"))


def layer_sizes(cell_versions: DataFrame, *lineage_cols: str) -> DataFrame:
    """Return the sizes of each post's latest stored layers. Spans are counted first to avoid shuffling JSON."""
    syntax_layers = ("tokens", "sentences", "verb_groups", "noun_chunks")
    qualifiers = [
        LAYER_CELLS[name].split(":")[1] for name in (*syntax_layers, *ENTITY_LAYERS)
    ]
    span_counts = cell_versions.filter(F.col("qualifier").isin(qualifiers)).withColumn(
        "n_spans", span_count()
    )

    def get_latest_size(name: str) -> Column:
        return F.max_by("n_spans", F.when(is_cell(LAYER_CELLS[name]), F.col("ts")))

    return span_counts.groupBy("row_key").agg(
        *(get_latest_size(name).alias(f"n_{name}") for name in syntax_layers),
        sum(map(get_latest_size, ENTITY_LAYERS)).alias("n_entities"),
        *(F.max_by(name, "ts").alias(name) for name in lineage_cols),
    )
