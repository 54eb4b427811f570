"""Dataset preparation, scoring and GAN training for digit images."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, flatten, lit, struct, when

from modelyard.functions.arrays import one_hot, reshape
from modelyard.functions.images import (
    NUM_CLASSES,
    MAX_PIXEL_VALUE,
    IMAGE_SIZE,
    is_valid_image,
    normalize_pixels,
)
from modelyard.functions.matrices import MatrixModel, score_vectors
from modelyard.functions.randomness import (
    DEFAULT_SEED,
    normal_vector,
    random_bits,
    uniform_vector,
)
from modelyard.models.adversarial import EPOCHS, LATENT_DIM, AdversarialPair
from modelyard.models.discriminator import ConvolutionalDiscriminator
from modelyard.models.training import SHARDS
from modelyard.operators import sampling
from modelyard.operators.ordering import with_row_numbers
from modelyard.runtime import materialize, new_scratch_path, create_small_df
from modelyard.sources.network_files import save_network
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_table

# Hold out one in every N training images for validation.
IMAGES_PER_VALIDATION_IMAGE = 12
BATCH_SIZE = 128
SAMPLES_PER_EPOCH = 6
NUM_UNIFORM_VALUES = 50
# Epoch count and batch size used by epoch_batches.
SHUFFLED_EPOCHS = 5
SHUFFLED_BATCH_SIZE = 16


def _filter_valid_images(images: DataFrame) -> DataFrame:
    return images.filter(is_valid_image(col("pixels")))


def _validate_images(images: DataFrame) -> DataFrame:
    """Return ``image_id``, ``source_set`` and a ``damaged`` struct holding the full row if the image is invalid.

    The result is materialized so that pixels are validated only once.
    """
    invalid_row = when(~is_valid_image(col("pixels")), struct(*images.columns))
    return materialize(
        images.select("image_id", "source_set", invalid_row.alias("damaged"))
    )


def _assign_splits(validation_results: DataFrame) -> DataFrame:
    """Assign a ``split`` to each valid ``image_id``: test images stay 'test', training images get 'train' or 'val'."""
    source_set = col("source_set")
    valid_images = validation_results.filter(
        col("damaged").isNull() & source_set.isin("train", "test")
    )
    train_images = valid_images.filter(source_set == "train")
    is_holdout = sampling.exact_sample_condition(
        train_images, "image_id", lambda n: n // IMAGES_PER_VALIDATION_IMAGE
    )
    return valid_images.select(
        "image_id",
        when((source_set == "train") & is_holdout, "val")
        .otherwise(source_set)
        .alias("split"),
    )


def run_digit_dataset(
    images: DataFrame, output_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Publish normalized ``images`` with their position and batch number, partitioned by split.

    Invalid images are published as ``damaged``. Test images are ordered by id and the other splits randomly.
    Only ids are sorted; pixel data is joined back afterwards.
    """
    sort_key = when(col("split") != "test", random_bits(lit("position"), "image_id"))
    validation_results = _validate_images(images)
    positions = with_row_numbers(
        _assign_splits(validation_results),
        [sort_key, "image_id"],
        "position",
        ["split"],
    )
    dataset = images.join(positions, "image_id").select(
        "image_id",
        "source_set",
        "label",
        "split",
        "position",
        sampling.batch_number("position", batch_size).alias("batch_no"),
        normalize_pixels(col("pixels"), "float").alias("pixels"),
    )
    with new_release(images.sparkSession, output_dir) as release:
        release.write(
            "damaged", validation_results.dropna(subset="damaged").select("damaged.*")
        )
        return release.write("images", dataset, ["split"])


def run_digit_generator(
    images: DataFrame, output_dir: str, epochs: int = EPOCHS, shards: int = SHARDS
) -> DataFrame:
    """Train a GAN on the training split and publish its ``generator`` and ``discriminator``.

    Also publishes a ``training_log`` with both losses and six ``samples`` per epoch. Samples are generated from
    fixed noise so they are comparable across epochs. ``shards`` is the number of parallel training tasks.
    """
    spark = images.sparkSession
    train_images = images.join(
        _assign_splits(_validate_images(images)).filter(col("split") == "train"),
        "image_id",
    )
    fixed_noise = np.random.default_rng(DEFAULT_SEED).standard_normal(
        (SAMPLES_PER_EPOCH, LATENT_DIM)
    )
    log_rows = []
    for epoch, (gan, losses) in enumerate(
        AdversarialPair.train(train_images, "image_id", epochs, shards)
    ):
        log_rows.append(
            (
                epoch,
                *losses,
                np.rint(MAX_PIXEL_VALUE * gan.draw(fixed_noise)).astype(int).tolist(),
            )
        )
    schema = "epoch int, generator_loss double, discriminator_loss double, samples array<array<int>>"
    with new_release(spark, output_dir) as release:
        save_network(release, "generator", gan.generator)
        save_network(release, "discriminator", gan.discriminator)
        return release.write("training_log", create_small_df(spark, log_rows, schema))


def score_images(images: DataFrame, model: MatrixModel) -> DataFrame:
    """Score the normalized pixels of each valid image with ``model`` and return the ``probability``."""
    probability = score_vectors(model, normalize_pixels(col("pixels")))
    return _filter_valid_images(images).select(
        "image_id", probability.alias("probability")
    )


def _read_images(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    return read_table(spark, data_dir, "digit_images", spread)


def digit_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the training, validation and test sets."""
    return run_digit_dataset(
        _read_images(spark, data_dir), new_scratch_path(spark, "digit-dataset")
    )


def digit_generator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the GAN for ten epochs and return the losses and sample images per epoch."""
    return run_digit_generator(
        _read_images(spark, data_dir, spread=False),
        new_scratch_path(spark, "digit-generator"),
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training images to batches of 16, reshuffling for each of five epochs."""
    train_ids = (
        _read_images(spark, data_dir, spread=False)
        .filter(col("source_set") == "train")
        .select("image_id")
    )
    return sampling.epoch_batches(
        train_ids, "image_id", SHUFFLED_EPOCHS, SHUFFLED_BATCH_SIZE
    )


def reshape_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid image as a 2D grid and as a flat vector with its one-hot label appended."""
    grid = reshape(col("pixels"), IMAGE_SIZE, IMAGE_SIZE).cast("array<array<int>>")
    conditioned = concat(flatten("grid"), one_hot(col("label"), NUM_CLASSES)).alias(
        "conditioned"
    )
    return (
        _filter_valid_images(_read_images(spark, data_dir))
        .withColumn("grid", grid)
        .select("image_id", "grid", conditioned)
    )


def random_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic normal and uniform random vectors for each image, seeded by its id."""
    return _read_images(spark, data_dir).select(
        "image_id",
        normal_vector(LATENT_DIM, "image_id").alias("normal_values"),
        uniform_vector(NUM_UNIFORM_VALUES, "image_id").alias("uniform_values"),
    )


def discriminator_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid image with the untrained convolutional discriminator."""
    return score_images(
        _read_images(spark, data_dir), ConvolutionalDiscriminator.untrained()
    )
