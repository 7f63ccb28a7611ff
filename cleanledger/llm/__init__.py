"""Jobs for preparing language-model training data: near-duplicate removal,
text classification, source mixing, packing and archive audits."""
