"""Text cleaning, tokenization and statistics. Null text is treated as empty throughout."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sqrt,
    substring,
    transform,
    try_divide,
    when,
)

from modelyard.functions.arrays import index_range, total, bind_once

# Words are delimited by Unicode whitespace and the four ASCII separator control characters.
WORD_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"
# A token is a run of Unicode letters and numbers.
TOKEN_CHAR_PATTERN = r"[\p{L}\p{N}]"
# All line terminator characters.
LINE_BREAK_CHARS = r"\n\r\x0b\x0c\x1c-\x1e\x85\u2028\u2029"

# Sequence length and special token ids expected by the shape generator's text encoder.
SEQUENCE_LENGTH = 77
BOS_TOKEN_ID = 49406
EOS_TOKEN_ID = 49407


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def strip_punctuation(text: Column | str) -> Column:
    """Remove the 32 ASCII punctuation characters, so that "re-do" becomes "redo"."""
    return regexp_replace(null_to_empty(text), r"\p{Punct}", "")


def clean(text: Column | str) -> Column:
    """Lowercase the text, replace line feeds with spaces and remove ASCII punctuation. Does not trim whitespace."""
    return replace(strip_punctuation(lower(text)), lit("\n"), lit(" "))


def words(text: Column | str) -> Column:
    """Split the text on whitespace, preserving case and punctuation."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def extract_alphanumeric_tokens(text: Column | str, min_length: int = 1) -> Column:
    """Extract maximal alphanumeric runs of at least ``min_length`` characters."""
    return regexp_extract_all(
        null_to_empty(text), lit(f"{TOKEN_CHAR_PATTERN}{{{min_length},}}"), 0
    )


def tokens(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens."""
    return extract_alphanumeric_tokens(lower(text))


def count_characters(text: Column | str, characters: str) -> Column:
    """Count the total occurrences of the given ASCII characters."""
    remaining = null_to_empty(text)
    for character in characters:
        remaining = replace(remaining, lit(character))
    return octet_length(null_to_empty(text)) - octet_length(remaining)


def filter_by_lexicon(word_list: Column, lexicon: Sequence[str]) -> Column:
    """Keep the words that appear in ``lexicon``, including duplicates."""
    return F.filter(word_list, lambda word: word.isin(*lexicon))


def mean_length(word_list: Column) -> Column:
    """Return the mean word length in code points, or null if there are no words."""
    return try_divide(F.length(concat_ws("", word_list)), size(word_list))


def distinct_share(text: Column | str) -> Column:
    """Return the ratio of distinct words to total words (type-token ratio), or null if there are no words."""
    return bind_once(
        words(text),
        lambda word_list: try_divide(size(array_distinct(word_list)), size(word_list)),
    )


def longest_word(text: Column | str) -> Column:
    """Return the longest word by code points, or null if there are no words. Ties go to the first occurrence."""

    def pick_longer(longest: Column, word: Column) -> Column:
        return when(F.length(word) <= F.length(longest), longest).otherwise(word)

    return aggregate(words(text), lit(None).cast("string"), pick_longer)


def sentence_length_stddev(text: Column | str) -> Column:
    """Return the population standard deviation of words per sentence.

    Splits on every ``.``, ``!`` and ``?``. Empty sentences are dropped; whitespace-only ones count as zero words.
    Returns 0 for empty text and null for text that contains only sentence terminators.
    """

    def population_stddev(lengths: Column) -> Column:
        count = size(lengths)
        sum_of_squares = total(transform(lengths, lambda length: length * length))
        scaled_variance = greatest(
            count * sum_of_squares - F.pow(total(lengths), 2), lit(0.0)
        )
        return try_divide(sqrt(scaled_variance), count)

    sentences = regexp_extract_all(text, lit("[^.!?]+"), 0)
    lengths = transform(sentences, lambda sentence: size(words(sentence)).cast("long"))
    return when(null_to_empty(text) == "", 0.0).otherwise(
        bind_once(lengths, population_stddev)
    )


def extract_numbered_lines(text: Column | str) -> Column:
    """Extract the full lines whose first character is a digit, in order."""
    return regexp_extract_all(
        null_to_empty(text),
        lit(f"(?<![^{LINE_BREAK_CHARS}])[0-9][^{LINE_BREAK_CHARS}]*"),
        0,
    )


def byte_values(raw: Column) -> Column:
    """Convert a binary value to an array of integers from 0 to 255."""
    offsets = index_range(F.length(raw))
    return transform(
        offsets,
        lambda offset: conv(F.hex(substring(raw, offset + 1, 1)), 16, 10).cast("int"),
    )


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 byte values from 0 to 255, usable as token ids without a vocabulary."""
    return bind_once(null_to_empty(text).cast("binary"), byte_values)


def pad_token_ids(
    ids: Column,
    length: int = SEQUENCE_LENGTH,
    start_id: int = BOS_TOKEN_ID,
    end_id: int = EOS_TOKEN_ID,
    pad_id: int = EOS_TOKEN_ID,
) -> Column:
    """Truncate ``ids`` to fit, add the start and end ids, and right-pad to exactly ``length``."""
    with_special_tokens = concat(
        array(lit(start_id)), F.slice(ids, 1, length - 2), array(lit(end_id))
    )
    return F.slice(
        concat(with_special_tokens, array_repeat(lit(pad_id), length)), 1, length
    )


def attention_mask(ids: Column, length: int = SEQUENCE_LENGTH) -> Column:
    """Build the mask matching :func:`pad_token_ids`: 1 for the start id, tokens and end id, and 0 for padding."""
    unpadded_length = least(size(ids) + 2, lit(length))
    return concat(
        array_repeat(lit(1), unpadded_length),
        array_repeat(lit(0), length - unpadded_length),
    )
