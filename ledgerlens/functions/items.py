"""One form for descriptions that people typed in different ways."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def item_name(description: Column) -> Column:
    """The description in Unicode form NFKC, lower case and single spaces; null or blank gives ''.

    Case, extra white space, ligatures and composed or decomposed accents make no difference;
    other accents, digits and punctuation do. Spark has no Unicode normalisation of its own, so
    texts are handed to Python in batches. Where texts repeat often, group by the plain description
    first, so that each different text is brought to this form once.
    """
    @F.pandas_udf("string")
    def normalise(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: " ".join(unicodedata.normalize("NFKC", text or "").lower().split()))

    # Spark would run a deterministic function once more for each filter on its result.
    return normalise.asNondeterministic()(description)
