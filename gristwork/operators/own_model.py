"""Annotate posts with a user-supplied model, such as a trained tagger that is expensive to load."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from gristwork.functions.names import quoted
from gristwork.functions.spans import LAYER_TYPE, layer_to_json
from gristwork.operators.cells import to_cells

# A model takes a batch of texts and returns each text's spans as (layer, start, end, label) tuples.
Span = tuple[str, int, int, str | None]
SpanModel = Callable[[list[str]], Iterable[Iterable[Span]]]


def apply_per_partition(
    df: DataFrame, load_model: Callable, apply_model: Callable, schema: str
) -> DataFrame:
    """Call ``apply_model(model, batch)`` on each pandas batch. ``load_model()`` runs once per non-empty partition."""

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for batch in batches:
            if model is None:
                model = load_model()
            yield apply_model(model, batch)

    return df.mapInPandas(process_batches, schema)


def predict_layers(
    posts: DataFrame, load_model: Callable[[], SpanModel], layers: Sequence[str]
) -> DataFrame:
    """Return one row per post with a column per layer. A span with invalid offsets or an unknown layer fails the job."""

    def group_spans_by_layer(text: str, spans: Iterable[Span]) -> dict[str, list[dict]]:
        spans_by_layer = {layer: [] for layer in layers}
        for layer, start, end, label in sorted(spans, key=lambda span: span[1:3]):
            if layer not in spans_by_layer or not 0 <= start < end <= len(text):
                raise ValueError(
                    f"the model gave an invalid span: {layer} [{start}, {end}) in {len(text)} characters"
                )
            spans_by_layer[layer].append(
                {
                    "start_pos": start,
                    "end_pos": end,
                    "span_text": text[start:end],
                    "label": label,
                }
            )
        return spans_by_layer

    def annotate_batch(model: SpanModel, batch: pd.DataFrame) -> pd.DataFrame:
        texts = batch["message"].fillna("").tolist()
        records = [
            group_spans_by_layer(text, spans)
            for text, spans in zip(texts, model(texts), strict=True)
        ]
        return pd.DataFrame(records, columns=list(layers)).assign(
            row_key=batch["row_key"].to_numpy()
        )

    schema = ", ".join(
        ["row_key string", *(f"{quoted(layer)} {LAYER_TYPE}" for layer in layers)]
    )
    return apply_per_partition(
        posts.select("row_key", "message"), load_model, annotate_batch, schema
    )


def predict_layer_cells(
    posts: DataFrame,
    load_model: Callable[[], SpanModel],
    layers: Sequence[str],
    family: str,
) -> DataFrame:
    """Return each predicted layer as a JSON cell, in the same format as the built-in layers."""
    cell_values = {
        f"{family}:{layer}": layer_to_json(quoted(layer)) for layer in layers
    }
    return to_cells(predict_layers(posts, load_model, layers), cell_values)


FORUM_MARKUP_LAYERS = ("link", "mention", "hashtag", "dose")


def load_forum_markup() -> SpanModel:
    """Return a regex model that finds links, mentions, hashtags and doses. Also a template for custom models."""
    pattern = re.compile(
        r"(?P<link>https?://\S+)|(?P<mention>@\w+)|(?P<hashtag>#\w+)"
        r"|(?P<dose>(?<![\w.,])\d+(?:[.,/]\d+)?\s?(?i:mg|mcg|ml|g|iu)\b)"
    )

    def extract_spans(texts: list[str]) -> Iterator[list[Span]]:
        for text in texts:
            yield [
                (match.lastgroup, match.start(), match.end(), match.lastgroup.upper())
                for match in pattern.finditer(text)
            ]

    return extract_spans
