"""Training-data operators: near duplicates, repeated passages, language, quality,
benchmark leaks, URL rules, chat formatting, token totals and source mixing."""
