"""Operations for preparing language-model training text: scoring, tokenising, deduplicating,
searching and packing the documents of a corpus."""
