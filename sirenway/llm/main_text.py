"""Main text extraction from web pages by DOM tree scoring.

Paragraphs are scored by length and comma count. Scores propagate to their ancestors and are discounted by link
density. The highest-scoring container is kept, along with siblings that continue its content. Pages are processed
independently, so no shuffle is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from sirenway.llm.documents import text_or_empty
from sirenway.llm.kernels.articles import main_texts
from sirenway.llm.tasks import map_column


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and `n_chars` for each row, including duplicates and null ids.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are stripped from the
    `html`. Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. The text is empty if the page is null or has no article. Ties between containers go to the
    first one.
    """
    text = map_column(text_or_empty("html"), main_texts, "string")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )
