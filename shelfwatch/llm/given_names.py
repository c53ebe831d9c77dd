"""Common given names by script and gender. Names that are also everyday words are excluded."""

GIVEN_NAMES: dict[tuple[str, str], tuple[str, ...]] = {
    ("latin", "female"): tuple(
        """Alice Amanda Anna Barbara Birgit Brigitte Carmen Catherine Céline Charlotte Chloé Claudia Cristina Elena
        Elizabeth Emily Emma Fatima Françoise Giulia Hannah Heike Helen Isabel Isabelle Jane Jennifer Jessica Julia
        Karen Katrin Laura Linda Lisa Lucía Margaret Maria María Marie Marta Mary Monika Nancy Nathalie Olivia Patricia
        Paula Petra Priya Sabine Sandra Sarah Sofia Sophie Susan Sylvie Teresa Ursula""".split()
    ),
    ("latin", "male"): tuple(
        """Ahmed Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Brian Carlos Charles Christopher Daniel
        David Diego Dieter Edward Fernando Francisco François George Giovanni Hans Jacques James Javier John Jorge José
        Joseph Juan Julien Jürgen Kevin Klaus Luis Lukas Manuel Marco Matthew Michael Miguel Mohammed Nicolas Pablo Paul
        Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang""".split()
    ),
    ("cyrillic", "female"): tuple(
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split()
    ),
    ("cyrillic", "male"): tuple(
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Сергей".split()
    ),
    ("greek", "female"): tuple(
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split()
    ),
    ("greek", "male"): tuple(
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split()
    ),
}
