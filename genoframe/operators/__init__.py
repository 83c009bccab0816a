"""Analysis steps as DataFrame-to-DataFrame transformations, independent of file paths."""
