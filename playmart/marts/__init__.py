"""The data model: staging views, two fact tables, two dimension tables, and play revisions."""
