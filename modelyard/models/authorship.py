"""Essay feature extraction, and a classifier that distinguishes machine-written essays from human-written ones."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from modelyard.functions.randomness import DEFAULT_SEED
from modelyard.functions.text import strip_punctuation
from modelyard.models.encoders import TextEncoder, embed, hashing_encoder
from modelyard.models.forest import MAX_DEPTH, Forest
from modelyard.models.scaling import Standardizer
from modelyard.models.sentiment import SentimentModel
from modelyard.models.tfidf import TfidfModel
from modelyard.operators.sampling import exact_sample_condition, split_label
from modelyard.operators.text_features import STYLE_FEATURES, with_style_features
from modelyard.runtime import materialize
from modelyard.sources.releases import Release

HUMAN, MACHINE = 0, 1


def filter_labelled(essays: DataFrame) -> DataFrame:
    """Return the essays labelled as human- or machine-written."""
    return essays.filter(col("label").isin(HUMAN, MACHINE))


def _extract_raw_features(
    essays: DataFrame,
    sentiment: SentimentModel,
    tfidf: TfidfModel,
    encoder: TextEncoder,
) -> DataFrame:
    """Replace ``text`` with ``features``: the style, TF-IDF and embedding vectors, concatenated without a join."""
    embedded = essays.withColumn("embedding", embed(strip_punctuation("text"), encoder))
    featurized = tfidf.transform_tokens(
        with_style_features(embedded, sentiment, tokens="_runs"), col("_runs")
    )
    features = concat(
        array(*STYLE_FEATURES).cast("array<double>"), "tfidf", "embedding"
    )
    return featurized.select(*essays.drop("text").columns, features.alias("features"))


@dataclass(frozen=True)
class EssayFeaturizer:
    """A fitted pipeline that converts text to a standardized feature vector."""

    sentiment: SentimentModel
    tfidf: TfidfModel
    standardizer: Standardizer
    encoder: TextEncoder

    @classmethod
    def fit_transform(
        cls,
        essays: DataFrame,
        reviews: DataFrame,
        encoder: TextEncoder = hashing_encoder,
    ) -> tuple["EssayFeaturizer", DataFrame]:
        """Fit on all the given essays and also return their features, so that no text is encoded twice."""
        sentiment = SentimentModel.fit(reviews)
        tfidf = TfidfModel.fit(essays)
        raw_features = materialize(
            _extract_raw_features(essays, sentiment, tfidf, encoder)
        )
        standardizer = Standardizer.fit(raw_features, "features")
        return cls(sentiment, tfidf, standardizer, encoder), raw_features.withColumn(
            "features", standardizer.scale("features")
        )

    def transform(self, essays: DataFrame) -> DataFrame:
        """Replace ``text`` with the standardized ``features``, without refitting."""
        raw_features = _extract_raw_features(
            essays, self.sentiment, self.tfidf, self.encoder
        )
        return raw_features.withColumn("features", self.standardizer.scale("features"))

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        base_names = [
            *STYLE_FEATURES,
            *(f"tfidf_{index}" for index in range(self.tfidf.size)),
        ]
        return base_names + [
            f"embed_{index}"
            for index in range(len(self.standardizer.means) - len(base_names))
        ]


@dataclass(frozen=True)
class AuthorshipClassifier:
    """A featurizer and the random forest trained on its output."""

    featurizer: EssayFeaturizer
    forest: Forest

    @classmethod
    def train(
        cls,
        essays: DataFrame,
        reviews: DataFrame,
        encoder: TextEncoder = hashing_encoder,
        max_depth: int = MAX_DEPTH,
        sample_size: int | None = None,
    ) -> tuple["AuthorshipClassifier", DataFrame]:
        """Train on a random 80% split of the labelled essays, or on a random sample of ``sample_size`` from that split.

        Also returns all labelled essays with their ``features`` and ``split``. The featurizer is fitted on every
        text but uses no labels; only the forest uses labels, and only those of the training rows.
        """
        featurizer, features = EssayFeaturizer.fit_transform(essays, reviews, encoder)
        split = split_label(filter_labelled(essays), "essay_id")
        is_train = split == "train"
        if sample_size is not None:
            candidates = filter_labelled(essays).filter(is_train)
            is_train &= exact_sample_condition(
                candidates, "essay_id", lambda _: sample_size, seed=DEFAULT_SEED + 1
            )
        examples = filter_labelled(features).withColumn("split", split)
        return (
            cls(featurizer, Forest.fit(examples.filter(is_train), max_depth=max_depth)),
            examples,
        )

    def transform(self, essays: DataFrame) -> DataFrame:
        """Replace ``text`` with ``probability`` and ``prediction``. Also supports streaming DataFrames."""
        return self.forest.transform(self.featurizer.transform(essays)).drop("features")

    def save(self, release: Release) -> None:
        """Save the forest and the featurizer state. The encoder is code and is not saved."""
        components = ("sentiment", "tfidf", "standardizer")
        release.write_json(
            "feature_state",
            {name: asdict(getattr(self.featurizer, name)) for name in components},
        )
        self.forest.save(release.path("forest"))

    @classmethod
    def load(
        cls, release: Release, encoder: TextEncoder = hashing_encoder
    ) -> "AuthorshipClassifier":
        """Load a saved classifier. ``encoder`` must be the one it was trained with."""
        state = release.read_json("feature_state")
        featurizer = EssayFeaturizer(
            SentimentModel(**state["sentiment"]),
            TfidfModel(**state["tfidf"]),
            Standardizer(**state["standardizer"]),
            encoder,
        )
        return cls(featurizer, Forest.load(release.path("forest")))
