"""Column-expression helpers: trimming, tokenising, number checks, rendering."""
