"""Writers for the text formats the clustering jobs exchange."""
