"""Text corpus preprocessing for language model training.

Filtering: ``url_rules``, ``toxicity``, ``licenses`` and ``personal_data``. Deduplication and similarity search:
``exact_dedup``, ``simhash`` and ``hilbert_search``. Tokenization: ``sentence_pieces`` and ``byte_pairs``. Dataset
assembly: ``mixing``, ``fill_in_middle``, ``sharding`` and ``merkle``. ``queries`` applies these to raw tables. Nothing
else in the library depends on this package.

Operators that return their input columns also pass through any extra columns, regardless of name. An input column
is overwritten only if it has the same name as an output column.
"""
