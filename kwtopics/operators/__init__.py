"""DataFrame operators: dense ids, parsing, term frequencies, dictionary
aggregates, sketches, EM training, Arrow-batched inference and flag encoding."""
