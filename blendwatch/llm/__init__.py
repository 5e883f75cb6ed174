"""Preparing text corpora for language-model training: language identification,
duplicate removal, benchmark decontamination, privacy, quality and packing."""
