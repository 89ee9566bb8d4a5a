"""Jobs that read extracts from a folder and run the operators."""
