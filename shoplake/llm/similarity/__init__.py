"""Text similarity clustering: shingling, MinHash LSH bucketing, verification and connected components."""
