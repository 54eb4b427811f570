"""Helpers for grayscale digit images stored as flat, row-major arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, get, transform

from modelyard.functions.arrays import is_finite_vector, literal_array

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE
NUM_CLASSES = 10
MAX_PIXEL_VALUE = 255

# Pixel mean and standard deviation expected by the digit models, on a 0 to 1 scale.
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081


def is_valid_image(pixels: Column) -> Column:
    """Check that an image has exactly ``NUM_PIXELS`` values, all in ``[0, 255]``. Never returns null."""
    return (
        is_finite_vector(pixels, NUM_PIXELS)
        & (array_min(pixels) >= 0)
        & (array_max(pixels) <= MAX_PIXEL_VALUE)
    )


def normalize_pixels(pixels: Column, element_type: str = "double") -> Column:
    """Standardize the pixels of a valid image using a precomputed lookup table."""
    normalized_values = [
        (pixel / MAX_PIXEL_VALUE - PIXEL_MEAN) / PIXEL_STD
        for pixel in range(MAX_PIXEL_VALUE + 1)
    ]
    lookup_table = literal_array(normalized_values, element_type)
    return transform(pixels, lambda pixel: get(lookup_table, pixel.cast("int")))
